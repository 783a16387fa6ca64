-- Each admission with the patient's next one.
SELECT *, lead(hadm_id) OVER history AS next_hadm_id,
    lead(admit_time) OVER history AS next_admit_time
FROM admissions
WINDOW history AS (PARTITION BY subject_id ORDER BY admit_time, row_id)
