-- uses: ordered_admissions
WITH marked AS (
    SELECT *,
        row_id > (SELECT coalesce(max(row_id), 0) FROM admissions WHERE store_time < '2009-01-01')
            AS is_new
    FROM ordered_admissions
), earlier AS (
    SELECT row_id, lead(admit_time) OVER (PARTITION BY subject_id ORDER BY admit_time, row_id)
        AS old_next_admit_time
    FROM marked WHERE NOT is_new
)
SELECT hadm_id, subject_id,
    CASE WHEN is_new THEN 'INSERT'
        WHEN old_next_admit_time IS DISTINCT FROM next_admit_time THEN 'UPDATE'
        ELSE 'KEEP' END AS action,
    old_next_admit_time, next_admit_time
FROM marked LEFT JOIN earlier USING (row_id)
WHERE subject_id IN (SELECT subject_id FROM marked WHERE is_new)
