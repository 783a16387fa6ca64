-- uses: ward_sightings
WITH waits AS (
    SELECT *, date_diff('minute', create_time, outcome_time) AS wait FROM callout
)
SELECT row_id AS callout_sk,
    if(subject_id IN (SELECT subject_id FROM patients), subject_id, -1) AS patient_id,
    hadm_id AS admission_id, strftime(create_time, '%Y%m%d')::INT AS create_date_sk,
    if(submit_ward_id IN (SELECT ward_id FROM ward_sightings), submit_ward_id, -1)
        AS submit_ward_id,
    if(callout_ward_id IN (SELECT ward_id FROM ward_sightings), callout_ward_id, -1)
        AS callout_ward_id,
    callout_service, callout_status, callout_outcome,
    date_diff('minute', create_time, acknowledge_time) AS admin_acknowledge_delay_minutes,
    (sign(wait) * ((abs(wait) * 200 + 60) // 120) * 0.01)::DECIMAL(10, 2)
        AS bed_placement_delay_hours,
    lower(rtrim(acknowledge_status, ' ')) = 'unacknowledged' AS is_unacknowledged_flag,
    wait > 360 AS is_severe_bed_block_flag
FROM waits
