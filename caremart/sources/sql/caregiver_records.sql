-- uses: delivered_records
-- Valid caregiver records; is_last marks the one that counts for its id and delivery.
SELECT extract_date, line_id, fields[1]::BIGINT AS row_id, fields[2]::BIGINT AS cg_id,
    fields[3] AS label, fields[4] AS description,
    line_id = max(line_id) OVER (PARTITION BY extract_date, fields[2]::BIGINT) AS is_last
FROM delivered_records
WHERE file_name = 'CAREGIVERS.csv' AND reason IS NULL
