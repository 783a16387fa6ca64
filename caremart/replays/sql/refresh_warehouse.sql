-- uses: staged_copies, caregiver_records, coded_diagnoses, ward_sightings, fluid_events
WITH latest AS (
    SELECT * FROM staged_copies WHERE run_no = 2
), codes AS (
    SELECT DISTINCT upper(rtrim(icd9_code, ' ')) AS code
    FROM d_icd_diagnoses JOIN latest ON extract_date = codes_date
), tests AS (
    SELECT item_id FROM d_lab_items JOIN latest ON extract_date = tests_date
), staged_admissions AS (
    SELECT *,
        lead(admit_time) OVER (PARTITION BY subject_id ORDER BY admit_time, row_id) AS next_time
    FROM admissions WHERE admit_time > '2001-01-01'
), pairs AS (
    SELECT seq_num FROM coded_diagnoses JOIN codes USING (code)
    WHERE row_id > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hadm_id, code)
)
SELECT 'dim_date' AS table_name, DATE '2014-01-01' - DATE '2001-01-01' AS row_count
UNION ALL SELECT 'dim_diagnosis', count(*) + 1 FROM codes
UNION ALL SELECT 'dim_patient', count(*) + 1 FROM patients
UNION ALL SELECT 'dim_caregiver', count(DISTINCT cg_id) + 1
    FROM caregiver_records JOIN latest ON extract_date = caregivers_date
UNION ALL SELECT 'dim_lab_items', count(*) + 1 FROM tests
UNION ALL SELECT 'dim_facility', count(DISTINCT ward_id) + 1
    FROM ward_sightings WHERE coalesce(transfer_row_id > 0, true)
UNION ALL SELECT 'fact_admissions', count(*)
    FROM staged_admissions JOIN patients USING (subject_id) WHERE next_time >= disch_time
UNION ALL SELECT 'bridge_diagnosis', count(seq_num) FROM pairs
UNION ALL SELECT 'fact_bed_coordination', count(*) FROM callout WHERE create_time > '2001-01-01'
UNION ALL SELECT 'fact_lab_event', count(*)
    FROM lab_events l JOIN tests USING (item_id) JOIN patients ON subject_id = patient_id
    WHERE l.row_id > 0 AND chart_time > '2001-01-01' AND chart_time < '2014-01-01'
UNION ALL SELECT 'fact_daily_icu', count(DISTINCT (subject_id, icu_stay_id, date_sk))
    FROM fluid_events JOIN patients USING (subject_id)
    WHERE is_in_scope AND event_time > '2001-01-01'
UNION ALL SELECT 'fact_icu_journey', count(*)
    FROM icu_stays JOIN patients USING (subject_id) JOIN staged_admissions USING (hadm_id)
    WHERE year(in_time) BETWEEN 2001 AND 2013
