-- uses: staging_runs, coded_diagnoses
SELECT row_id, subject_id, hadm_id, seq_num, cleaned_code AS icd9_code, run_no
FROM coded_diagnoses JOIN staging_runs USING (row_id)
WHERE source = 'diagnoses_icd'
