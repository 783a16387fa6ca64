-- uses: delivered_records, delivered_fields
SELECT file_name, extract_date, f.column_name, count(*) AS record_count,
    count(*) FILTER (fields[field_no] IS NULL) AS null_count,
    count(*) FILTER (fields[field_no] IS NULL AND is_required) AS missing_count,
    count(*) FILTER (length(fields[field_no]) > width) AS too_long_count,
    (max(length(fields[field_no])) FILTER (kind = 'text'))::INT AS max_length
FROM delivered_records JOIN delivered_fields f USING (file_name)
WHERE is_well_formed
GROUP BY ALL
