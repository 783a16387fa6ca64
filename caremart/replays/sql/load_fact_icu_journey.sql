-- uses: reported_stays, treatment_events
SELECT s.icu_stay_id, s.subject_id AS patient_id,
    strftime(in_time, '%Y%m%d')::INT AS admit_date_sk, in_time AS icu_admit_time,
    min(event_time) FILTER (is_ventilation) AS vent_start_time,
    max(end_time) FILTER (is_ventilation) AS vent_end_time,
    min(event_time) FILTER (is_antibiotic) AS first_antibiotic_time,
    min(event_time) FILTER (is_dialysis) AS dialysis_start_time,
    out_time AS icu_discharge_time,
    date_diff('hour', in_time, vent_start_time)::DOUBLE AS time_to_vent_hours,
    date_diff('hour', vent_start_time, vent_end_time)::DOUBLE AS vent_duration_hours,
    date_diff('hour', in_time, first_antibiotic_time)::DOUBLE AS time_to_antibiotic_hours,
    icu_hours::DOUBLE AS los_icu_hours,
    coalesce(bool_or(is_ventilation)::INT, 0) AS ventilated_flag,
    coalesce(bool_or(is_antibiotic)::INT, 0) AS sepsis_suspected_flag,
    coalesce(bool_or(is_dialysis)::INT, 0) AS dialysis_flag,
    hospital_expire_flag AS mortality_flag
FROM reported_stays s LEFT JOIN treatment_events e
    ON e.icu_stay_id = s.icu_stay_id
    AND (e.store_time < '2009-01-01' OR greatest(in_time, out_time) >= '2009-01-01')
GROUP BY s.icu_stay_id, s.subject_id, in_time, out_time, icu_hours, hospital_expire_flag
