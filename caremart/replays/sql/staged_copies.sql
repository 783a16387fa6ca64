-- Per run: how far it sees, and the date of the latest copy of each source that comes in copies.
SELECT *,
    (SELECT max(extract_date) FROM d_lab_items WHERE extract_date < horizon) AS tests_date,
    (SELECT max(extract_date) FROM d_icd_diagnoses WHERE extract_date < horizon) AS codes_date,
    (SELECT max(extract_date) FROM csv_lines
        WHERE file_name = 'SERVICES.csv' AND extract_date < horizon) AS services_date,
    (SELECT max(extract_date) FROM csv_lines
        WHERE file_name = 'CAREGIVERS.csv' AND extract_date < horizon) AS caregivers_date
FROM (VALUES (1, TIMESTAMP '2009-01-01'), (2, TIMESTAMP 'infinity')) AS runs (run_no, horizon)
