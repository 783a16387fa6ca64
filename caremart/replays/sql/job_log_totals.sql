-- uses: corrected_totals, fluid_events
-- The job log without its stamps and affected_rows, which depends on what a refresh rewrites.
WITH days AS (
    SELECT run_no, event_date, sum(fluid + blood) - sum(urine + drain) AS net
    FROM fluid_events
    JOIN (VALUES (1, TIMESTAMP '2009-01-01'), (2, TIMESTAMP '2009-01-02 02:00:00'),
            (3, TIMESTAMP '2009-01-06 02:00:00')) AS runs (run_no, run_time)
        ON store_time < run_time AND event_date < run_time::DATE
    WHERE is_in_scope
        AND icu_stay_id IN (SELECT icu_stay_id FROM icu_stays WHERE in_time < '2009-01-01')
        AND subject_id IN (SELECT subject_id FROM patients
            JOIN patient_registrations USING (subject_id) WHERE store_time < '2009-01-01')
    GROUP BY run_no, subject_id, icu_stay_id, event_date
), second_start AS (
    SELECT coalesce(max(event_date) - 2, DATE '2001-01-01') AS day FROM days WHERE run_no = 1
), after_second AS (
    SELECT days.* FROM days JOIN second_start ON run_no = if(event_date < day, 1, 2)
), third_start AS (
    SELECT coalesce(max(event_date) - 2, (SELECT day FROM second_start)) AS day
    FROM after_second WHERE run_no = 2
), nights AS (
    SELECT 2 AS run_no, net FROM after_second
    UNION ALL SELECT 3, net FROM after_second JOIN third_start ON event_date < day
    UNION ALL SELECT 3, net FROM days JOIN third_start ON event_date >= day AND run_no = 3
    UNION ALL SELECT unnest([2, 3]), NULL
)
SELECT run_no, table_name, 'refresh' AS job_name, 'INSERT' AS action_name, row_count, total
FROM corrected_totals
WHERE run_no <> 2 AND table_name IN ('fact_lab_event', 'fact_daily_icu', 'fact_icu_journey')
UNION ALL
SELECT run_no, 'fact_daily_icu', 'nightly', 'INSERT', count(net), coalesce(sum(net), 0)
FROM nights GROUP BY run_no
