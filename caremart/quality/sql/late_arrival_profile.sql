WITH delays AS (
    SELECT source, greatest(store_time::DATE - event_time::DATE, 0)::INT AS delay_days,
        count(*) AS event_count
    FROM (
        SELECT feed AS source, event_time, store_time FROM icu_events
        UNION ALL SELECT 'lab_events', chart_time, store_time FROM lab_events
    )
    WHERE event_time IS NOT NULL AND store_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(event_count) OVER so_far / sum(event_count) OVER whole AS cumulative_share,
    (sum(event_count) OVER whole - sum(event_count) OVER so_far)::BIGINT AS missed_count
FROM delays
WINDOW whole AS (PARTITION BY source), so_far AS (PARTITION BY source ORDER BY delay_days)
