-- uses: fluid_events
SELECT e.subject_id AS patient_id, icu_stay_id, date_sk,
    sum(fluid) AS fluid_input_ml, sum(blood) AS blood_input_ml,
    sum(urine) AS urine_output_ml, sum(drain) AS drain_output_ml,
    sum(fluid + blood) AS total_input_ml, sum(urine + drain) AS total_output_ml,
    sum(fluid + blood) - sum(urine + drain) AS net_fluid_ml,
    if(event_date < in_time OR event_date > out_time, NULL, event_date - in_time::DATE)::INT
        AS los_icu_day
FROM fluid_events e JOIN icu_stays USING (icu_stay_id)
WHERE is_in_scope AND e.subject_id IN (SELECT subject_id FROM patients)
GROUP BY ALL
