-- Insurance and ethnicity of each patient's latest admission at the first and at the second run.
WITH earlier AS (
    SELECT * FROM admissions WHERE store_time < '2009-01-01'
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admit_time DESC, row_id DESC) = 1
), later AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admit_time DESC, row_id DESC) = 1
)
SELECT subject_id AS patient_id,
    CASE
        WHEN o.row_id IS NULL THEN 'INSERT'
        WHEN upper(rtrim(o.insurance, ' ')) <> upper(rtrim(n.insurance, ' '))
            OR upper(rtrim(o.ethnicity, ' ')) <> upper(rtrim(n.ethnicity, ' ')) THEN 'UPDATE'
    END AS action,
    o.insurance AS old_insurance, n.insurance AS new_insurance,
    o.ethnicity AS old_ethnicity, n.ethnicity AS new_ethnicity
FROM later n LEFT JOIN earlier o USING (subject_id)
WHERE subject_id IN (SELECT subject_id FROM patients)
