-- uses: delivered_records, delivered_fields
WITH parsed AS (
    SELECT line_id, file_name, extract_date, list(
        CASE kind WHEN 'id' THEN fields[field_no]::BIGINT::VARCHAR
            WHEN 'number' THEN (fields[field_no]::DOUBLE + 0)::VARCHAR
            ELSE fields[field_no] END ORDER BY field_no) AS field_values
    FROM delivered_records JOIN delivered_fields USING (file_name)
    WHERE is_well_formed
    GROUP BY ALL
)
SELECT file_name, extract_date, column_name AS key_column,
    try_cast(field_values[field_no] AS BIGINT) AS key_value, count(*) AS record_count,
    count(DISTINCT field_values) AS variant_count, min(line_id) AS first_line_id,
    max(line_id) AS last_line_id
FROM parsed JOIN delivered_fields USING (file_name)
WHERE column_name IN ('row_id', 'cg_id') AND key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
