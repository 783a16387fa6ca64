-- uses: staged_copies, staging_runs, caregiver_records
-- uses: coded_diagnoses, ward_sightings, fluid_events
-- Every table only grows here, so each is described by the run that first adds each of its rows.
WITH runs AS (
    SELECT run_no AS run, * EXCLUDE (run_no) FROM staged_copies
), codes AS (
    SELECT upper(rtrim(icd9_code, ' ')) AS code, min(run) AS code_run
    FROM d_icd_diagnoses JOIN runs ON extract_date = codes_date GROUP BY ALL
), caregiver_versions AS (
    SELECT min(run) AS run
    FROM caregiver_records JOIN runs ON extract_date = caregivers_date AND is_last
    GROUP BY cg_id, [upper(rtrim(coalesce(text, ''), ' ')) FOR text IN [label, description]]
), test_versions AS (
    SELECT item_id, min(run) AS test_run
    FROM d_lab_items JOIN runs ON extract_date = tests_date
    GROUP BY item_id, [upper(rtrim(text, ' '))
        FOR text IN [label, fluid, category, coalesce(loinc_code, 'Unknown')]]
), wards AS (
    SELECT min(if(transfer_row_id IS NULL, if(visible_from < '2009-01-01', 1, 2), run_no)) AS run
    FROM ward_sightings LEFT JOIN staging_runs ON source = 'transfers' AND row_id = transfer_row_id
    GROUP BY ward_id
), staged_admissions AS (
    SELECT *, lead(admit_time) OVER (PARTITION BY run, subject_id ORDER BY admit_time, row_id)
        AS next_time
    FROM admissions JOIN staging_runs USING (row_id) JOIN runs ON run_no <= run
    WHERE source = 'admissions'
), pairs AS (
    SELECT run, hadm_id, code, seq_num
    FROM coded_diagnoses JOIN staging_runs USING (row_id) JOIN codes USING (code)
    JOIN runs ON greatest(run_no, code_run) <= run
    WHERE source = 'diagnoses_icd'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run, hadm_id, code)
), taken_results AS (
    SELECT * FROM lab_events JOIN staging_runs USING (row_id)
    WHERE source = 'lab_events' AND row_id > 0
    QUALIFY run_no = 1 OR row_id > max(if(run_no = 1, row_id, 0)) OVER ()
), icu_days AS (
    SELECT event_date,
        min(if(in_time < '2009-01-01' AND event_date < '2009-01-01', run_no, 2)) AS run
    FROM fluid_events e JOIN staging_runs r ON r.row_id = e.row_id AND source = feed
    JOIN icu_stays USING (icu_stay_id)
    WHERE is_in_scope AND e.subject_id IN (SELECT subject_id FROM patients)
    GROUP BY e.subject_id, icu_stay_id, event_date
), added (table_name, run) AS (
    SELECT 'dim_date', 1 FROM range(DATE '2014-01-01' - DATE '2001-01-01')
    UNION ALL SELECT unnest(['dim_diagnosis', 'dim_patient', 'dim_caregiver', 'dim_lab_items',
        'dim_facility']), 1
    UNION ALL SELECT 'dim_diagnosis', code_run FROM codes
    UNION ALL SELECT 'dim_patient', 1 FROM patients
    UNION ALL SELECT 'dim_caregiver', run FROM caregiver_versions
    UNION ALL SELECT 'dim_lab_items', test_run FROM test_versions
    UNION ALL SELECT 'dim_facility', run FROM wards
    UNION ALL SELECT 'fact_admissions', min(run)
        FROM staged_admissions JOIN patients USING (subject_id)
        WHERE next_time >= disch_time GROUP BY hadm_id
    UNION ALL SELECT 'bridge_diagnosis', min(run)
        FROM pairs WHERE seq_num IS NOT NULL GROUP BY hadm_id, code
    UNION ALL SELECT 'fact_bed_coordination', run_no FROM staging_runs WHERE source = 'callout'
    UNION ALL SELECT 'fact_lab_event', run_no
        FROM taken_results JOIN test_versions USING (item_id)
        JOIN patients ON subject_id = patient_id
        WHERE test_run <= run_no AND chart_time < '2014-01-01'
    UNION ALL SELECT 'fact_daily_icu', run FROM icu_days
        WHERE run = 1
            OR event_date >= ALL (SELECT event_date - 2 FROM icu_days WHERE run = 1)
    UNION ALL SELECT 'fact_icu_journey', min(run)
        FROM icu_stays JOIN patients USING (subject_id) JOIN staged_admissions USING (hadm_id)
        WHERE year(in_time) BETWEEN 2001 AND 2013
            AND if(run = 1, in_time < '2009-01-01', greatest(in_time, out_time) >= '2009-01-01')
        GROUP BY icu_stay_id
    UNION ALL SELECT unnest(['fact_admissions', 'bridge_diagnosis', 'fact_bed_coordination',
        'fact_lab_event', 'fact_daily_icu', 'fact_icu_journey']), NULL
)
SELECT run_no, table_name, count(*) FILTER (run <= run_no) AS row_count
FROM added, unnest([1, 2]) AS r (run_no)
GROUP BY ALL
