-- uses: delivered_records
SELECT l.file_id, l.file_name, l.extract_date, count(r.line_id) AS record_count,
    count(r.line_id) - count(reason) AS valid_count, count(reason) AS rejected_count,
    max(try_cast(fields[1] AS BIGINT)) FILTER (reason IS NULL) AS max_row_id
FROM csv_lines l LEFT JOIN delivered_records r ON l.line_id = r.line_id
WHERE l.file_name IN ('CAREGIVERS.csv', 'SERVICES.csv', 'LAB_EVENTS.csv')
GROUP BY ALL
