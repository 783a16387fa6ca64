-- uses: delivered_fields
-- Every record with its unquoted fields and its first fault.
WITH records AS (
    SELECT l.*, regexp_replace(l.line, '\r$', '') || ',' AS body, n.field_count
    FROM csv_lines l
    JOIN (SELECT file_name, count(*) AS field_count FROM delivered_fields GROUP BY ALL) n
        USING (file_name)
    WHERE l.line_no > 1
), split AS (
    SELECT *,
        [nullif(CASE WHEN part LIKE '"%' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
            FOR part IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
        regexp_full_match(body, '(("([^"]|"")*"|[^",]*),)+') AND len(fields) = field_count
            AS has_shape
    FROM records
), verdicts AS (
    SELECT line_id, field_no, column_name, fields[field_no] AS text,
        CASE
            WHEN text IS NULL THEN CASE WHEN is_required THEN 2 END
            WHEN kind = 'id' AND NOT (
                regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL) THEN 1
            WHEN kind = 'number' AND NOT (
                regexp_full_match(text, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)) THEN 1
            WHEN kind = 'time' AND NOT (
                regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND text NOT LIKE '0000%' AND try_cast(text AS TIMESTAMP) IS NOT NULL) THEN 1
            WHEN length(text) > width THEN 3
        END AS fault
    FROM split JOIN delivered_fields USING (file_name)
    WHERE has_shape
), first_faults AS (
    SELECT * FROM verdicts
    WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY fault, field_no) = 1
)
SELECT line_id, file_id, file_name, extract_date, line_no, line, fields, column_name,
    CASE WHEN has_shape THEN ['type', 'required', 'width'][fault] ELSE 'shape' END AS reason,
    coalesce(reason IN ('required', 'width'), true) AS is_well_formed
FROM split LEFT JOIN first_faults USING (line_id)
