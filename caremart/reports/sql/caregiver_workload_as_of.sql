-- uses: caregiver_records
SELECT year(event_time)::INT AS year, feed, coalesce(upper(rtrim(label, ' ')), 'UNKNOWN') AS role,
    count(*) AS event_count, count(DISTINCT e.cg_id) AS caregiver_count,
    count(DISTINCT icu_stay_id) AS stay_count
FROM icu_events e ASOF LEFT JOIN (SELECT * FROM caregiver_records WHERE is_last) c
    ON e.cg_id = c.cg_id AND e.event_time::DATE >= c.extract_date
WHERE event_time IS NOT NULL
GROUP BY ALL
