-- uses: ordered_admissions
SELECT hadm_id, subject_id, next_hadm_id,
    (next_admit_time::DATE - disch_time::DATE)::INT AS gap_days,
    coalesce(next_admit_time >= disch_time AND gap_days <= 30, false) AS is_readmission_30_days
FROM ordered_admissions
