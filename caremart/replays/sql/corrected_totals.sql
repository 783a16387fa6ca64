-- uses: corrected_runs, corrected_rows
WITH tables AS (
    SELECT run_no, unnest(['dim_date', 'dim_diagnosis', 'dim_patient', 'dim_caregiver',
        'dim_lab_items', 'dim_facility', 'fact_admissions', 'bridge_diagnosis',
        'fact_bed_coordination', 'fact_lab_event', 'fact_daily_icu', 'fact_icu_journey'])
        AS table_name
    FROM corrected_runs
)
SELECT run_no, table_name, count(unknown_keys) AS row_count,
    coalesce(sum(unknown_keys), 0)::BIGINT AS unknown_keys, coalesce(sum(measure), 0) AS total
FROM tables LEFT JOIN corrected_rows USING (run_no, table_name)
GROUP BY run_no, table_name
