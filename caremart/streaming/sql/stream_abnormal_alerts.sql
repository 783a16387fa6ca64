-- uses: flagged_results
SELECT patient_id, time_bucket(INTERVAL 6 HOUR, chart_time) - to_hours(earlier) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end, count(*) AS result_count,
    count(*) FILTER (is_abnormal) AS abnormal_count,
    max(chart_time) FILTER (is_abnormal) AS last_abnormal_time
FROM flagged_results, unnest([0, 6, 12, 18]) AS offsets (earlier)
WHERE chart_time IS NOT NULL
GROUP BY 1, 2
HAVING abnormal_count >= 10
