-- uses: coded_diagnoses
WITH kept AS (
    SELECT *
    FROM coded_diagnoses JOIN (VALUES (1), (2)) AS runs (run_no)
        ON run_no = 2 OR store_time < '2009-01-01' AND known_from < '2009-01-01'
    WHERE known_from IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY run_no, hadm_id, code)
)
SELECT hadm_id AS diagnosis_group_sk, code AS icd9_code, seq_num AS sequence_number,
    seq_num = 1 AS is_primary_diagnosis
FROM kept
WHERE seq_num IS NOT NULL
QUALIFY run_no = min(run_no) OVER (PARTITION BY hadm_id, code)
