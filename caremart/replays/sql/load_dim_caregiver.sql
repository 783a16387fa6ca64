-- uses: caregiver_records
WITH versions AS (
    SELECT *, [upper(rtrim(coalesce(text, ''), ' ')) FOR text IN [label, description]] AS tracked
    FROM caregiver_records
    WHERE is_last
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cg_id ORDER BY extract_date)
)
SELECT row_number() OVER (ORDER BY extract_date, cg_id) AS caregiver_sk, cg_id AS caregiver_id,
    label, description, extract_date AS valid_from,
    lead(extract_date, 1, DATE '9999-12-31') OVER (PARTITION BY cg_id ORDER BY extract_date)
        AS valid_to,
    valid_to = DATE '9999-12-31' AS is_current
FROM versions
UNION ALL
SELECT -1, -1, 'Unknown', 'Unknown Caregiver', DATE '1900-01-01', DATE '9999-12-31', true
