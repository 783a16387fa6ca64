WITH kept AS (
    SELECT * FROM lab_events WHERE chart_time IS NOT NULL AND value_num > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY patient_id, item_id, chart_time)
)
SELECT row_id, patient_id, item_id, chart_time, value_num,
    lag(chart_time) OVER series AS previous_time, lag(value_num) OVER series AS previous_value,
    value_num / previous_value AS ratio
FROM kept
WINDOW series AS (PARTITION BY patient_id, item_id ORDER BY chart_time)
QUALIFY chart_time <= previous_time + INTERVAL 48 HOUR
    AND (value_num >= 2 * previous_value OR value_num <= previous_value / 2)
