-- The refreshes under the corrected rules: how far each sees, and its latest dated copies. Runs 2
-- and 4 each follow run 1 directly.
SELECT *,
    (SELECT max(extract_date) FROM d_lab_items WHERE extract_date < horizon) AS tests_date,
    (SELECT max(extract_date) FROM d_icd_diagnoses WHERE extract_date < horizon) AS codes_date,
    (SELECT max(extract_date) FROM csv_lines
        WHERE file_name = 'CAREGIVERS.csv' AND extract_date < horizon) AS caregivers_date
FROM (VALUES (1, TIMESTAMP '2009-01-01'), (2, TIMESTAMP 'infinity'), (4, TIMESTAMP '2009-01-07'))
    AS runs (run_no, horizon)
