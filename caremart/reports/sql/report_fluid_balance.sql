-- uses: load_fact_daily_icu_corrected
SELECT los_icu_day, count(*) AS patient_days, avg(total_input_ml) AS mean_input_ml,
    avg(total_output_ml) AS mean_output_ml, avg(net_fluid_ml) AS mean_net_ml,
    avg((round(net_fluid_ml, 3) > 0)::INT) AS positive_share
FROM load_fact_daily_icu_corrected
WHERE los_icu_day IS NOT NULL
GROUP BY los_icu_day
