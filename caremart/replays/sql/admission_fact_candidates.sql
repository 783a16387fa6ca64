-- The fact row of each admission of a known patient, as each of the two runs sees it.
WITH runs (run_no) AS (
    VALUES (1), (2)
), seen AS (
    SELECT *,
        lead(admit_time) OVER (PARTITION BY run_no, subject_id ORDER BY admit_time, row_id)
            AS next_time,
        date_diff('minute', admit_time, disch_time) AS stay,
        date_diff('hour', disch_time, next_time) AS gap
    FROM admissions JOIN runs ON run_no = 2 OR store_time < '2009-01-01'
), moves AS (
    SELECT run_no, hadm_id, count(DISTINCT icu_stay_id) AS stay_count, count(*) AS move_count
    FROM transfers JOIN runs ON run_no = 2 OR store_time < '2009-01-01'
    GROUP BY ALL
)
SELECT run_no, next_time >= disch_time AS ends_before_next,
    hadm_id AS admission_id, subject_id AS patient_id,
    strftime(admit_time, '%Y%m%d')::INT AS admit_date_sk,
    strftime(disch_time, '%Y%m%d')::INT AS disch_date_sk,
    hadm_id AS diagnosis_group_sk,
    (sign(stay) * ((abs(stay) * 200 + 1440) // 2880) * 0.01)::DECIMAL(10, 2) AS length_of_stay_days,
    coalesce(hospital_expire_flag = 1, false) AS is_hospital_mortality,
    coalesce(date_diff('day', disch_time, next_time) <= 30, false) AS is_readmission_30_days,
    ((gap * 200 + 24) // 48 * 0.01)::DECIMAL(10, 2) AS days_until_next_admission,
    coalesce(stay_count, 0) AS total_icu_stays_count,
    coalesce(move_count, 0) AS total_ward_transfers_count
FROM seen LEFT JOIN moves USING (run_no, hadm_id)
WHERE subject_id IN (SELECT subject_id FROM patients)
