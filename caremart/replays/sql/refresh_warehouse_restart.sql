-- uses: refresh_warehouse
SELECT attempt, table_name,
    CASE WHEN attempt = 1 AND table_name = 'fact_lab_event' THEN 'FAILED'
        WHEN attempt = 1 AND table_name IN ('fact_daily_icu', 'fact_icu_journey') THEN 'INITIAL'
        ELSE 'SUCCESS' END AS status,
    status = 'FAILED' AS has_error,
    if(status = 'SUCCESS', w.row_count, 0) AS row_count
FROM refresh_warehouse w, unnest([1, 2]) AS a (attempt)
WHERE table_name NOT LIKE 'dim%'
