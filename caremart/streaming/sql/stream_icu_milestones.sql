-- uses: treatment_events
SELECT icu_stay_id,
    min(event_time) FILTER (is_ventilation) AS vent_start_time,
    max(end_time) FILTER (is_ventilation) AS vent_end_time,
    min(event_time) FILTER (is_antibiotic) AS first_antibiotic_time,
    min(event_time) FILTER (is_dialysis) AS dialysis_start_time,
    bool_or(is_ventilation)::INT AS ventilated_flag,
    bool_or(is_antibiotic)::INT AS sepsis_suspected_flag,
    bool_or(is_dialysis)::INT AS dialysis_flag
FROM treatment_events
WHERE icu_stay_id IS NOT NULL AND (is_ventilation OR is_antibiotic OR is_dialysis)
GROUP BY icu_stay_id
