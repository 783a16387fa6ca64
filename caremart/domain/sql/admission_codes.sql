-- uses: coded_diagnoses
SELECT DISTINCT hadm_id, code FROM coded_diagnoses WHERE known_from IS NOT NULL
