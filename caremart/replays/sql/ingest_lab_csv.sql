-- uses: delivered_records
SELECT fields[1]::BIGINT AS row_id, fields[2]::BIGINT AS patient_id,
    fields[3]::BIGINT AS admission_id, fields[4]::BIGINT AS item_id,
    fields[5]::TIMESTAMP AS chart_time, fields[6] AS value, fields[7]::DOUBLE AS value_num,
    fields[8] AS value_uom, fields[9] AS flag, extract_date
FROM delivered_records
WHERE file_name = 'LAB_EVENTS.csv' AND reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY fields[1]::BIGINT ORDER BY extract_date DESC, line_id DESC) = 1
