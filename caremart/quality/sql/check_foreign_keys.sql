-- uses: staged_copies, service_records, caregiver_records, coded_diagnoses
WITH declared AS (
    SELECT unnest(children) AS child, column_name, parent FROM (VALUES
        ('subject_id', 'patients', ['admissions', 'callout', 'diagnoses_icd', 'icu_stays',
            'transfers', 'services', 'input_cv', 'input_mv', 'output', 'procedure']),
        ('hadm_id', 'admissions', ['callout', 'diagnoses_icd', 'icu_stays', 'transfers',
            'services', 'input_cv', 'input_mv', 'output', 'procedure']),
        ('icu_stay_id', 'icu_stays', ['transfers', 'input_cv', 'input_mv', 'output', 'procedure']),
        ('cg_id', 'caregivers', ['input_cv', 'input_mv', 'output', 'procedure']),
        ('item_id', 'd_items', ['input_mv', 'output', 'procedure']),
        ('item_id', 'd_lab_items', ['lab_events']),
        ('icd9_code', 'd_icd_diagnoses', ['diagnoses_icd'])
    ) AS t (column_name, parent, children)
), latest AS (
    SELECT * FROM staged_copies WHERE run_no = 2
), child_rows AS (
    SELECT 'admissions' AS child, subject_id FROM admissions
    UNION ALL BY NAME SELECT 'callout' AS child, subject_id, hadm_id FROM callout
    UNION ALL BY NAME SELECT 'diagnoses_icd' AS child, subject_id, hadm_id, code AS icd9_code
        FROM coded_diagnoses
    UNION ALL BY NAME SELECT 'icu_stays' AS child, subject_id, hadm_id FROM icu_stays
    UNION ALL BY NAME SELECT 'transfers' AS child, subject_id, hadm_id, icu_stay_id FROM transfers
    UNION ALL BY NAME SELECT 'services' AS child, subject_id, hadm_id
        FROM service_records JOIN latest ON extract_date = services_date
    UNION ALL BY NAME SELECT feed AS child, subject_id, hadm_id, icu_stay_id, cg_id, item_id
        FROM icu_events
    UNION ALL BY NAME SELECT 'lab_events' AS child, item_id FROM lab_events
), child_values AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM child_rows)
    ON COLUMNS(* EXCLUDE (child)) INTO NAME column_name VALUE key_value
), parent_values (owner, present_value) AS (
    SELECT 'patients', subject_id::VARCHAR FROM patients
    UNION SELECT 'admissions', hadm_id::VARCHAR FROM admissions
    UNION SELECT 'icu_stays', icu_stay_id::VARCHAR FROM icu_stays
    UNION SELECT 'caregivers', cg_id::VARCHAR
        FROM caregiver_records JOIN latest ON extract_date = caregivers_date
    UNION SELECT 'd_items', item_id::VARCHAR FROM d_items
    UNION SELECT 'd_lab_items', item_id::VARCHAR FROM d_lab_items
    UNION SELECT 'd_icd_diagnoses', upper(rtrim(icd9_code, ' ')) FROM d_icd_diagnoses
)
SELECT child, column_name, parent, count(key_value) AS checked_rows,
    count(key_value) FILTER (present_value IS NULL) AS orphan_rows,
    count(DISTINCT key_value) FILTER (present_value IS NULL) AS orphan_keys
FROM declared LEFT JOIN child_values USING (child, column_name)
LEFT JOIN parent_values ON owner = parent AND present_value = key_value
GROUP BY ALL
