-- uses: counted_admissions, load_fact_daily_icu, load_fact_daily_icu_corrected
WITH facts (rules, year, has_died, input_ml, output_ml) AS (
    SELECT 'classic', year(admit_time), has_died, 0, 0
        FROM counted_admissions WHERE next_admit_time IS NOT NULL
    UNION ALL SELECT 'corrected', year(admit_time), has_died, 0, 0 FROM counted_admissions
    UNION ALL SELECT 'classic', date_sk // 10000, NULL, total_input_ml, total_output_ml
        FROM load_fact_daily_icu
    UNION ALL SELECT 'corrected', date_sk // 10000, NULL, total_input_ml, total_output_ml
        FROM load_fact_daily_icu_corrected
)
SELECT rules, year::INT AS year, count(has_died) AS admission_count,
    count(*) FILTER (has_died) AS death_count,
    sum(input_ml) AS total_input_ml, sum(output_ml) AS total_output_ml
FROM facts
GROUP BY ALL
