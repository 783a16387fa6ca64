-- uses: ordered_admissions
-- The admissions of known patients that the next one does not overlap.
SELECT *,
    coalesce(date_diff('day', disch_time, next_admit_time) <= 30, false) AS is_readmitted,
    coalesce(hospital_expire_flag = 1, false) AS has_died,
    date_diff('minute', admit_time, disch_time) AS stay_minutes,
    (sign(stay_minutes) * ((abs(stay_minutes) * 200 + 1440) // 2880) * 0.01)::DECIMAL(10, 2)
        AS stay_days
FROM ordered_admissions
WHERE subject_id IN (SELECT subject_id FROM patients)
    AND coalesce(next_admit_time >= disch_time, true)
