WITH results AS (
    SELECT *, coalesce(store_time < '2009-01-01', false) AS is_early FROM lab_events
), marks AS (
    SELECT coalesce(max(chart_time), '2001-01-01') AS time_mark, greatest(max(row_id), 0) AS id_mark
    FROM results WHERE is_early AND chart_time > '2001-01-01'
)
SELECT coalesce(year(chart_time), -1)::INT AS chart_year,
    CASE
        WHEN chart_time IS NULL THEN 'no_time'
        WHEN chart_time <= '2001-01-01' THEN 'before_floor'
        WHEN NOT is_early AND chart_time <= time_mark THEN 'behind_time_mark'
        WHEN row_id <= if(is_early, 0, id_mark) THEN 'behind_id_mark'
        WHEN chart_time >= '2014-01-01' THEN 'outside_calendar'
        WHEN patient_id NOT IN (SELECT subject_id FROM patients) THEN 'unknown_patient'
        WHEN NOT EXISTS (
            SELECT 1 FROM d_lab_items t
            WHERE t.item_id = r.item_id AND (NOT is_early OR extract_date < '2009-01-01')
        ) THEN 'unknown_item'
        ELSE 'loaded'
    END AS fate,
    count(*) AS result_count, count(DISTINCT patient_id) AS patient_count
FROM results r, marks
GROUP BY 1, 2
