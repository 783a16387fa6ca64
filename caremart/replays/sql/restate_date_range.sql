-- uses: fluid_events
SELECT icu_stay_id, event_date, feed, count(*) AS event_count, sum(volume) AS volume,
    if(event_date BETWEEN '2008-12-20' AND '2009-03-10', 2, 1) AS run_no
FROM fluid_events
WHERE run_no = 1 OR NOT coalesce(is_error = 1 OR cancel_reason > 0, false)
GROUP BY ALL
