-- uses: corrected_runs, caregiver_records, coded_diagnoses, dictionary_codes
-- uses: ward_sightings, fluid_events
-- Every row of every table after each corrected refresh, reduced to what is counted and summed.
WITH history AS (
    SELECT r.run_no, step.run_no AS step, step.* EXCLUDE (run_no)
    FROM corrected_runs r JOIN corrected_runs step ON step.run_no IN (1, r.run_no)
), registered AS (
    SELECT run_no, subject_id
    FROM patients LEFT JOIN patient_registrations USING (subject_id)
    JOIN corrected_runs ON run_no = 2 OR store_time < horizon
), seen_admissions AS (
    SELECT run_no, sent.*
    FROM admissions a JOIN corrected_runs ON run_no = 2 OR a.store_time < horizon
    JOIN (FROM admissions UNION ALL BY NAME FROM admission_revisions) sent USING (row_id, hadm_id)
    WHERE run_no = 2 OR sent.store_time < horizon
    QUALIFY row_number() OVER (PARTITION BY run_no, row_id ORDER BY revision_id DESC NULLS LAST) = 1
), seen_requests AS (
    SELECT run_no, sent.*, date_diff('minute', sent.create_time, sent.outcome_time) AS wait
    FROM callout c JOIN corrected_runs ON run_no = 2 OR c.store_time < horizon
    JOIN (FROM callout UNION ALL BY NAME FROM callout_revisions) sent USING (row_id, hadm_id)
    WHERE run_no = 2 OR sent.store_time < horizon
    QUALIFY row_number() OVER (PARTITION BY run_no, row_id ORDER BY revision_id DESC NULLS LAST) = 1
), followed AS (
    SELECT run_no, subject_id, disch_time,
        lead(admit_time) OVER (PARTITION BY run_no, subject_id ORDER BY admit_time, row_id)
            AS next_time
    FROM seen_admissions
), codes AS (
    SELECT run_no, upper(rtrim(icd9_code, ' ')) AS member, code, min(step) AS first_step
    FROM dictionary_codes JOIN history ON extract_date = codes_date GROUP BY ALL
), caregiver_versions AS (
    SELECT DISTINCT run_no, cg_id,
        [upper(rtrim(coalesce(text, ''), ' ')) FOR text IN [label, description]]
    FROM caregiver_records JOIN history ON extract_date = caregivers_date AND is_last
), test_versions AS (
    SELECT DISTINCT run_no, item_id, [upper(rtrim(text, ' '))
        FOR text IN [label, fluid, category, coalesce(loinc_code, 'Unknown')]]
    FROM d_lab_items JOIN history ON extract_date = tests_date
), wards AS (
    SELECT DISTINCT run_no, ward_id
    FROM ward_sightings JOIN corrected_runs ON run_no = 2 OR visible_from < horizon
), pairs AS (
    SELECT run_no, step, hadm_id, code, seq_num
    FROM coded_diagnoses JOIN codes USING (code) JOIN history USING (run_no)
    WHERE first_step <= step AND (step = 2 OR store_time < horizon)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_no, step, hadm_id, code)
), ventilation AS (
    SELECT run_no, icu_stay_id, date_diff('hour', min(event_time), max(end_time)) AS hours
    FROM icu_events JOIN d_items USING (item_id)
    JOIN corrected_runs ON run_no = 2 OR store_time < horizon
    WHERE feed = 'procedure' AND category ILIKE '%respiratory%'
    GROUP BY ALL
)
SELECT run_no, 'dim_date' AS table_name, 0 AS unknown_keys, 0::DOUBLE AS measure
    FROM corrected_runs, range(DATE '2014-01-01' - DATE '2001-01-01')
UNION ALL SELECT run_no, unnest(['dim_diagnosis', 'dim_patient', 'dim_caregiver', 'dim_lab_items',
    'dim_facility']), 0, 0 FROM corrected_runs
UNION ALL SELECT run_no, 'dim_diagnosis', 0, 0 FROM codes
UNION ALL SELECT run_no, 'dim_patient', 0, 0 FROM registered
UNION ALL SELECT run_no, 'dim_caregiver', 0, 0 FROM caregiver_versions
UNION ALL SELECT run_no, 'dim_lab_items', 0, 0 FROM test_versions
UNION ALL SELECT run_no, 'dim_facility', 0, 0 FROM wards
UNION ALL SELECT run_no, 'fact_admissions', 0,
        (date_diff('hour', disch_time, next_time) * 200 + 24) // 48 * 0.01
    FROM followed JOIN registered USING (run_no, subject_id)
    WHERE coalesce(next_time >= disch_time, true)
UNION ALL SELECT run_no, 'bridge_diagnosis', 0, arg_min(seq_num, step)
    FROM pairs WHERE seq_num IS NOT NULL GROUP BY run_no, hadm_id, code
UNION ALL SELECT c.run_no, 'fact_bed_coordination',
        (p.subject_id IS NULL)::INT + (s.ward_id IS NULL)::INT + (w.ward_id IS NULL)::INT,
        sign(wait) * ((abs(wait) * 200 + 60) // 120) * 0.01
    FROM seen_requests c
    LEFT JOIN registered p ON p.run_no = c.run_no AND p.subject_id = c.subject_id
    LEFT JOIN wards s ON s.run_no = c.run_no AND s.ward_id = submit_ward_id
    LEFT JOIN wards w ON w.run_no = c.run_no AND w.ward_id = callout_ward_id
UNION ALL SELECT run_no, 'fact_lab_event', 0, value_num
    FROM lab_events JOIN registered ON subject_id = patient_id JOIN corrected_runs USING (run_no)
    SEMI JOIN test_versions USING (run_no, item_id)
    WHERE year(chart_time) BETWEEN 2001 AND 2013 AND (run_no = 2 OR store_time < horizon)
UNION ALL SELECT run_no, 'fact_daily_icu', 0, sum(fluid + blood) - sum(urine + drain)
    FROM fluid_events e JOIN registered USING (subject_id) JOIN corrected_runs USING (run_no)
    JOIN icu_stays USING (icu_stay_id)
    WHERE is_in_scope AND (run_no = 2 OR store_time < horizon)
        AND in_time < horizon AND event_date < horizon
    GROUP BY run_no, e.subject_id, icu_stay_id, event_date
UNION ALL SELECT run_no, 'fact_icu_journey', 0, hours
    FROM icu_stays JOIN registered USING (subject_id) JOIN corrected_runs USING (run_no)
    SEMI JOIN seen_admissions USING (run_no, hadm_id)
    LEFT JOIN ventilation USING (run_no, icu_stay_id)
    WHERE year(in_time) BETWEEN 2001 AND 2013 AND in_time < horizon
