-- uses: staged_copies, service_records, caregiver_records
WITH staged (run_no, source, nulls) AS (
    SELECT run_no, 'patients', [dob IS NULL, dod IS NULL] FROM staged_copies, patients
    UNION ALL
    SELECT run_no, 'icu_stays', [out_time IS NULL, los IS NULL]
    FROM staged_copies JOIN icu_stays ON in_time < horizon
    UNION ALL
    SELECT run_no, 'd_items', [label IS NULL, abbreviation IS NULL, db_source IS NULL,
        category IS NULL, unit_name IS NULL, param_type IS NULL]
    FROM staged_copies, d_items
    UNION ALL
    SELECT run_no, 'd_lab_items', [false]
    FROM staged_copies JOIN d_lab_items ON extract_date = tests_date
    UNION ALL
    SELECT run_no, 'd_icd_diagnoses', [false]
    FROM staged_copies JOIN d_icd_diagnoses ON extract_date = codes_date
    UNION ALL
    SELECT run_no, 'services', [prev_service IS NULL, curr_service IS NULL]
    FROM staged_copies JOIN service_records ON extract_date = services_date AND is_last
    UNION ALL
    SELECT run_no, 'caregivers', [label IS NULL, description IS NULL]
    FROM staged_copies JOIN caregiver_records ON extract_date = caregivers_date AND is_last
)
SELECT run_no, source, count(nulls) AS row_count,
    coalesce(sum(list_sum(nulls::INT[])), 0)::BIGINT AS null_cells
FROM staged_copies
CROSS JOIN unnest(['patients', 'icu_stays', 'd_items', 'd_lab_items', 'd_icd_diagnoses',
    'services', 'caregivers']) AS s (source)
LEFT JOIN staged USING (run_no, source)
GROUP BY ALL
