-- uses: fluid_events
WITH RECURSIVE usable AS (
    SELECT * FROM fluid_events
    WHERE is_in_scope AND subject_id IN (SELECT subject_id FROM patients)
), nights (night_no, run_time) AS (
    VALUES (1, TIMESTAMP '2008-12-31 02:00:00'), (2, TIMESTAMP '2009-01-01 02:00:00'),
        (3, TIMESTAMP '2009-01-02 02:00:00'), (4, TIMESTAMP '2009-01-06 02:00:00')
), starts (night_no, first_day) AS (
    SELECT 1, DATE '2001-01-01'
    UNION ALL
    SELECT night_no + 1, coalesce((
        SELECT max(event_date) - 2 FROM usable
        WHERE store_time < run_time AND event_date BETWEEN first_day AND run_time::DATE - 1
    ), first_day)
    FROM starts JOIN nights USING (night_no)
), last_writes AS (
    SELECT event_date, max(run_time) AS run_time
    FROM starts JOIN nights USING (night_no)
    JOIN usable ON event_date BETWEEN first_day AND run_time::DATE - 1
    GROUP BY event_date
)
SELECT subject_id AS patient_id, icu_stay_id, date_sk, sum(fluid + blood) AS total_input_ml,
    sum(urine + drain) AS total_output_ml, sum(fluid + blood) - sum(urine + drain) AS net_fluid_ml,
    run_time::DATE AS loaded_on
FROM usable JOIN last_writes USING (event_date)
WHERE store_time < run_time
GROUP BY ALL
