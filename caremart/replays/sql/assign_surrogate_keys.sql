SELECT row_id, row_number() OVER (ORDER BY run_no, row_id) AS lab_event_sk, run_no
FROM (SELECT row_id, if(store_time < '2009-01-01', 1, 2) AS run_no FROM lab_events)
