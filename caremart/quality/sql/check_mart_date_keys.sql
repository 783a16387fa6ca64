-- uses: counted_admissions
SELECT table_name, fact_id, column_name, strftime(at_time, '%Y%m%d')::INT AS date_sk
FROM (
    SELECT 'fact_admissions', hadm_id, 'admit_date_sk', admit_time FROM counted_admissions
    UNION ALL
    SELECT 'fact_admissions', hadm_id, 'disch_date_sk', disch_time FROM counted_admissions
    UNION ALL
    SELECT 'fact_bed_coordination', row_id, 'create_date_sk', create_time FROM callout
) AS t (table_name, fact_id, column_name, at_time)
WHERE year(at_time) NOT BETWEEN 2001 AND 2013
