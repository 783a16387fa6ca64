WITH kept AS (
    SELECT subject_id AS patient_id, admit_time, upper(rtrim(insurance, ' ')) AS insurance
    FROM admissions
    QUALIFY row_id = max(row_id) OVER (PARTITION BY subject_id, admit_time)
), starts AS (
    SELECT * FROM kept
    QUALIFY insurance IS DISTINCT FROM
        lag(insurance) OVER (PARTITION BY patient_id ORDER BY admit_time)
), periods AS (
    SELECT patient_id, (row_number() OVER history)::INT AS version_no, insurance,
        admit_time AS valid_from, lead(admit_time) OVER history AS valid_to
    FROM starts
    WINDOW history AS (PARTITION BY patient_id ORDER BY admit_time)
)
SELECT p.*, valid_to IS NULL AS is_current, count(*) AS admission_count
FROM kept k ASOF JOIN periods p ON k.patient_id = p.patient_id AND k.admit_time >= p.valid_from
GROUP BY ALL
