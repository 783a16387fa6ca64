-- uses: delivered_records
SELECT line_id, file_id, file_name, line_no, reason, column_name, line
FROM delivered_records
WHERE reason IS NOT NULL
