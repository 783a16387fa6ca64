SELECT patient_id, item_id, chart_time, row_id, admission_id, value, value_num, value_uom, flag,
    count(*) OVER same_result AS send_count
FROM lab_events
WHERE chart_time IS NOT NULL
WINDOW same_result AS (PARTITION BY patient_id, item_id, chart_time)
QUALIFY row_id = max(row_id) OVER same_result
