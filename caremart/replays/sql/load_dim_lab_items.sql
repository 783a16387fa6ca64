WITH versions AS (
    SELECT *, coalesce(loinc_code, 'Unknown') AS loinc,
        [upper(rtrim(text, ' ')) FOR text IN [label, fluid, category, loinc]] AS tracked
    FROM d_lab_items
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY item_id ORDER BY extract_date)
)
SELECT row_number() OVER (ORDER BY extract_date, item_id) AS lab_test_sk, item_id, label, fluid,
    category, loinc AS loinc_code, extract_date AS valid_from,
    lead(extract_date, 1, DATE '9999-12-31') OVER (PARTITION BY item_id ORDER BY extract_date)
        AS valid_to,
    valid_to = DATE '9999-12-31' AS is_current
FROM versions
UNION ALL
SELECT -1, -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', DATE '1900-01-01', DATE '9999-12-31',
    true
