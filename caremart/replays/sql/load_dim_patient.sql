-- uses: coverage_states
WITH coverage AS (
    SELECT *, action = 'UPDATE'
        OR action = 'INSERT' AND rtrim(new_insurance || new_ethnicity, ' ') <> '' AS has_changed
    FROM coverage_states
)
SELECT row_number() OVER (ORDER BY subject_id) AS patient_sk, subject_id AS patient_id,
    CASE upper(rtrim(gender, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unk' END
        AS gender,
    if(has_changed, new_ethnicity, old_ethnicity) AS ethnicity,
    if(has_changed, new_insurance, old_insurance) AS insurance,
    dob AS date_of_birth, dod AS date_of_death
FROM patients LEFT JOIN coverage c ON c.patient_id = subject_id
UNION ALL
SELECT -1, -1, 'Unk', 'Unknown', 'Unknown', NULL, NULL
