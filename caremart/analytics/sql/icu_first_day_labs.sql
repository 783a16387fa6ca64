-- uses: flagged_results
SELECT icu_stay_id, item_id, count(*) AS result_count,
    count(*) FILTER (is_abnormal) AS abnormal_count,
    min(value_num) AS min_value, max(value_num) AS max_value,
    any_value(value_num ORDER BY chart_time, r.row_id) AS earliest_value,
    any_value(value_num ORDER BY chart_time DESC, r.row_id DESC) AS latest_value
FROM icu_stays JOIN flagged_results r ON patient_id = subject_id
WHERE chart_time >= in_time AND chart_time < in_time + INTERVAL 24 HOUR
GROUP BY ALL
