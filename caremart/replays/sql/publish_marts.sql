-- uses: refresh_warehouse, staged_copies, coded_diagnoses, dictionary_codes, fluid_events
-- uses: load_fact_bed_coordination
WITH latest AS (
    SELECT * FROM staged_copies WHERE run_no = 2
), staged_admissions AS (
    SELECT hadm_id, subject_id, disch_time,
        lead(admit_time) OVER (PARTITION BY subject_id ORDER BY admit_time, row_id) AS next_time
    FROM admissions WHERE admit_time > '2001-01-01'
), pairs AS (
    SELECT seq_num FROM coded_diagnoses
    WHERE row_id > 0
        AND code IN (SELECT code FROM dictionary_codes JOIN latest ON extract_date = codes_date)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hadm_id, code)
), fluid_groups AS (
    SELECT subject_id, icu_stay_id, event_date, feed, item_category,
        sum(fluid + blood) AS given, sum(urine + drain) AS lost
    FROM fluid_events WHERE is_in_scope AND event_time > '2001-01-01' GROUP BY ALL
), ventilation AS (
    SELECT icu_stay_id, date_diff('hour', min(event_time), max(end_time)) AS hours
    FROM icu_events JOIN d_items USING (item_id)
    WHERE feed = 'procedure' AND category ILIKE '%respiratory%' AND event_time > '2001-01-01'
    GROUP BY ALL
), facts (table_name, patient_id, measure) AS (
    SELECT 'fact_admissions', subject_id,
            (date_diff('hour', disch_time, next_time) * 200 + 24) // 48 / 100
        FROM staged_admissions JOIN patients USING (subject_id) WHERE next_time >= disch_time
    UNION ALL SELECT 'bridge_diagnosis', NULL, seq_num FROM pairs
    UNION ALL SELECT 'fact_bed_coordination', patient_id, bed_placement_delay_hours
        FROM load_fact_bed_coordination JOIN callout ON row_id = callout_sk
        WHERE create_time > '2001-01-01'
    UNION ALL SELECT 'fact_lab_event', patient_id, value_num
        FROM lab_events l JOIN patients ON subject_id = patient_id
        JOIN d_lab_items USING (item_id) JOIN latest ON extract_date = tests_date
        WHERE l.row_id > 0 AND chart_time > '2001-01-01' AND chart_time < '2014-01-01'
    UNION ALL SELECT 'fact_daily_icu', subject_id,
            sum(given) * greatest(count(*) FILTER (feed = 'output'), 1)
                - sum(lost) * greatest(count(*) FILTER (feed <> 'output'), 1)
        FROM fluid_groups JOIN patients USING (subject_id)
        GROUP BY subject_id, icu_stay_id, event_date
    UNION ALL SELECT 'fact_icu_journey', subject_id, hours
        FROM icu_stays JOIN patients USING (subject_id) SEMI JOIN staged_admissions USING (hadm_id)
        LEFT JOIN ventilation USING (icu_stay_id)
        WHERE year(in_time) BETWEEN 2001 AND 2013
), totals AS (
    SELECT table_name, row_count, count(DISTINCT patient_id) AS patient_count,
        coalesce(sum(measure), 0) AS total,
        table_name IN ('fact_lab_event', 'fact_daily_icu', 'fact_icu_journey') AS is_clinical
    FROM refresh_warehouse LEFT JOIN facts USING (table_name)
    GROUP BY table_name, row_count
)
SELECT attempt, channel, table_name,
    if(attempt = 1 AND is_clinical, 0, row_count) AS row_count,
    if(attempt = 1 AND is_clinical, 0, patient_count) AS patient_count,
    if(attempt = 1 AND is_clinical, 0, total) AS total
FROM totals, unnest([1, 2]) AS a (attempt), unnest(['view', 'export']) AS c (channel)
