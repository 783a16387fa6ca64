-- uses: fluid_events, load_fact_daily_icu_corrected
WITH factors AS (
    SELECT subject_id AS patient_id, icu_stay_id, date_sk,
        greatest(count(*) FILTER (feed = 'output'), 1) AS outputs,
        greatest(count(*) FILTER (feed <> 'output'), 1) AS inputs
    FROM (SELECT DISTINCT subject_id, icu_stay_id, date_sk, feed, item_category FROM fluid_events)
    GROUP BY ALL
)
SELECT patient_id, icu_stay_id, date_sk,
    d.fluid_input_ml * outputs AS fluid_input_ml, d.blood_input_ml * outputs AS blood_input_ml,
    d.urine_output_ml * inputs AS urine_output_ml, d.drain_output_ml * inputs AS drain_output_ml,
    d.total_input_ml * outputs AS total_input_ml, d.total_output_ml * inputs AS total_output_ml,
    d.total_input_ml * outputs - d.total_output_ml * inputs AS net_fluid_ml, los_icu_day
FROM load_fact_daily_icu_corrected d JOIN factors USING (patient_id, icu_stay_id, date_sk)
