WITH portions AS (
    SELECT *, unnest(generate_series(
        event_time::DATE, greatest(event_time, end_time)::DATE, INTERVAL 1 DAY)) AS day_start
    FROM icu_events
    WHERE feed = 'input_mv' AND icu_stay_id IS NOT NULL AND amount IS NOT NULL
), shares AS (
    SELECT *, if(end_time > event_time,
        (epoch_us(least(end_time, day_start + INTERVAL 1 DAY))
            - epoch_us(greatest(event_time, day_start)))
            / (epoch_us(end_time) - epoch_us(event_time)), 1) AS part
    FROM portions
)
SELECT icu_stay_id, day_start::DATE AS infusion_date, count(*) AS infusion_count,
    sum(amount * part) AS volume
FROM shares
WHERE part > 0 AND year(day_start) BETWEEN 2001 AND 2013
GROUP BY ALL
