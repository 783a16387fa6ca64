-- uses: treatment_events, flagged_results
SELECT d.row_id AS dose_row_id, r.row_id AS lab_row_id, patient_id, event_time AS dose_time,
    r.item_id AS lab_item_id, chart_time AS lab_time
FROM treatment_events d JOIN flagged_results r ON patient_id = subject_id
WHERE is_antibiotic AND is_abnormal
    AND chart_time BETWEEN event_time - INTERVAL 6 HOUR AND event_time + INTERVAL 6 HOUR
