-- uses: staging_runs
SELECT row_id, subject_id, hadm_id, admit_time, disch_time, admission_type, admission_location,
    discharge_location, insurance, ethnicity, diagnosis, hospital_expire_flag, run_no
FROM admissions JOIN staging_runs USING (row_id)
WHERE source = 'admissions'
