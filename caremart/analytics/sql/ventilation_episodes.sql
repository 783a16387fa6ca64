-- uses: treatment_events
WITH records AS (
    SELECT * FROM treatment_events
    WHERE is_ventilation AND icu_stay_id IS NOT NULL AND end_time > event_time
), starts AS (
    SELECT DISTINCT icu_stay_id, event_time AS start_time FROM records r
    WHERE NOT EXISTS (
        SELECT 1 FROM records o
        WHERE o.icu_stay_id = r.icu_stay_id
            AND o.event_time < r.event_time AND o.end_time >= r.event_time)
), episodes AS (
    SELECT r.icu_stay_id, start_time, max(end_time) AS end_time, count(*) AS record_count
    FROM records r ASOF JOIN starts s
        ON r.icu_stay_id = s.icu_stay_id AND r.event_time >= s.start_time
    GROUP BY ALL
)
SELECT icu_stay_id, (row_number() OVER stay)::INT AS episode_no, start_time, end_time, record_count,
    epoch(end_time - start_time) / 3600 AS duration_hours,
    epoch(start_time - lag(end_time) OVER stay) / 3600 AS pause_hours
FROM episodes
WINDOW stay AS (PARTITION BY icu_stay_id ORDER BY start_time)
