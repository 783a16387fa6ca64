-- uses: delivered_records
-- Valid service handovers; is_last marks the one that counts for its id and delivery.
SELECT extract_date, fields[1]::BIGINT AS row_id, fields[2]::BIGINT AS subject_id,
    fields[3]::BIGINT AS hadm_id, fields[4]::TIMESTAMP AS transfer_time,
    fields[5] AS prev_service, fields[6] AS curr_service,
    line_id = max(line_id) OVER (PARTITION BY extract_date, fields[1]::BIGINT) AS is_last
FROM delivered_records
WHERE file_name = 'SERVICES.csv' AND reason IS NULL
