-- uses: fluid_events
SELECT icu_stay_id, date_sk, count(*) AS event_count, sum(fluid + blood) AS total_input_ml,
    sum(urine + drain) AS total_output_ml, total_input_ml - total_output_ml AS net_fluid_ml
FROM fluid_events
WHERE is_in_scope
GROUP BY icu_stay_id, date_sk
