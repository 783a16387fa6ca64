-- uses: treatment_events, flagged_results
WITH abnormal AS (
    SELECT * FROM flagged_results WHERE is_abnormal AND chart_time IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY patient_id, chart_time)
)
SELECT d.row_id AS dose_row_id, subject_id AS patient_id, event_time AS dose_time,
    r.row_id AS lab_row_id, r.item_id AS lab_item_id, chart_time AS lab_time, value_num,
    date_diff('minute', chart_time, event_time) AS age_minutes
FROM treatment_events d ASOF LEFT JOIN abnormal r
    ON subject_id = r.patient_id AND event_time >= chart_time
WHERE is_antibiotic
