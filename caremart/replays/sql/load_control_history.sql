WITH after_first AS (
    SELECT row_id, 1 AS loaded_by FROM lab_events WHERE store_time < '2005-01-01' AND row_id > 0
), after_third AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT row_id, 3 FROM lab_events
    WHERE store_time < '2012-01-01' AND row_id > (SELECT coalesce(max(row_id), 0) FROM after_first)
), after_fourth AS (
    SELECT * FROM after_third
    UNION ALL
    SELECT row_id, 4 FROM lab_events
    WHERE row_id > (SELECT coalesce(max(row_id), 0) FROM after_third)
)
SELECT run_no, CASE run_no WHEN 0 THEN 'INITIAL' WHEN 2 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
    run_no = 2 AS has_error, coalesce(max(row_id), 0) AS last_processed_id,
    count(*) FILTER (loaded_by = run_no) AS affected_rows, count(row_id) AS table_rows
FROM unnest([0, 1, 2, 3, 4, 5]) AS r (run_no) LEFT JOIN after_fourth ON loaded_by <= run_no
GROUP BY run_no
