-- uses: ward_sightings
-- Run 1 takes the rows as first sent, and run 2 the newest revision of each.
WITH sent_admissions AS (
    SELECT * FROM (FROM admissions UNION ALL BY NAME FROM admission_revisions)
    SEMI JOIN admissions USING (row_id, hadm_id)
    JOIN unnest([1, 2]) AS runs (run_no) ON run_no = 2 OR revision_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, row_id ORDER BY revision_id DESC NULLS LAST) = 1
), sent_requests AS (
    SELECT *, date_diff('minute', create_time, outcome_time) AS wait,
        date_diff('minute', create_time, acknowledge_time) AS delay,
        lower(rtrim(acknowledge_status, ' ')) = 'unacknowledged' AS is_open
    FROM (FROM callout UNION ALL BY NAME FROM callout_revisions)
    SEMI JOIN (SELECT row_id, hadm_id FROM callout) USING (row_id, hadm_id)
    JOIN unnest([1, 2]) AS runs (run_no) ON run_no = 2 OR revision_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, row_id ORDER BY revision_id DESC NULLS LAST) = 1
), followed AS (
    SELECT *,
        lead(admit_time) OVER (PARTITION BY run_no, subject_id ORDER BY admit_time, row_id)
            AS next_time,
        date_diff('minute', admit_time, disch_time) AS stay,
        date_diff('hour', disch_time, next_time) AS gap
    FROM sent_admissions
), moves AS (
    SELECT hadm_id, count(DISTINCT icu_stay_id) AS stay_count, count(*) AS move_count
    FROM transfers GROUP BY ALL
), facts (table_name, fact_id, run_no, progress, shown) AS (
    SELECT 'fact_admissions', hadm_id, run_no, [run_no::TEXT], MAP {
        'patient_id': subject_id::TEXT,
        'admit_date_sk': strftime(admit_time, '%Y%m%d'),
        'disch_date_sk': strftime(disch_time, '%Y%m%d'),
        'diagnosis_group_sk': hadm_id::TEXT,
        'length_of_stay_days':
            (sign(stay) * ((abs(stay) * 200 + 1440) // 2880) * 0.01)::DECIMAL(10, 2)::TEXT,
        'is_hospital_mortality': coalesce(hospital_expire_flag = 1, false)::TEXT,
        'is_readmission_30_days':
            coalesce(date_diff('day', disch_time, next_time) <= 30, false)::TEXT,
        'days_until_next_admission': ((gap * 200 + 24) // 48 * 0.01)::DECIMAL(10, 2)::TEXT,
        'total_icu_stays_count': coalesce(stay_count, 0)::TEXT,
        'total_ward_transfers_count': coalesce(move_count, 0)::TEXT}
    FROM followed LEFT JOIN moves USING (hadm_id)
    WHERE subject_id IN (SELECT subject_id FROM patients)
        AND coalesce(next_time >= disch_time, true)
    UNION ALL
    SELECT 'fact_bed_coordination', row_id, run_no,
        [upper(rtrim(callout_status, ' ')), upper(rtrim(callout_outcome, ' ')),
            coalesce(delay, -1)::TEXT, wait::TEXT, is_open::TEXT],
        MAP {
            'patient_id': if(subject_id IN (SELECT subject_id FROM patients), subject_id, -1)::TEXT,
            'callout_status': callout_status,
            'callout_outcome': callout_outcome,
            'admin_acknowledge_delay_minutes': delay::TEXT,
            'bed_placement_delay_hours':
                (sign(wait) * ((abs(wait) * 200 + 60) // 120) * 0.01)::DECIMAL(10, 2)::TEXT,
            'is_unacknowledged_flag': is_open::TEXT,
            'is_severe_bed_block_flag': (wait > 360)::TEXT}
    FROM sent_requests
), cells AS (
    SELECT * EXCLUDE (shown), unnest(map_keys(shown)) AS column_name,
        unnest(map_values(shown)) AS text
    FROM facts
)
SELECT table_name, fact_id, column_name, if(o.run_no IS NULL, 'INSERT', 'UPDATE') AS action,
    o.text AS old_value, n.text AS new_value
FROM (FROM cells WHERE run_no = 2) n
LEFT JOIN (FROM cells WHERE run_no = 1) o USING (table_name, fact_id, column_name)
WHERE n.text IS DISTINCT FROM o.text AND n.progress IS DISTINCT FROM o.progress
    AND (o.run_no IS NULL OR column_name <> 'admit_date_sk')
