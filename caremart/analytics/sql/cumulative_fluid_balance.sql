-- uses: fluid_events
WITH days AS (
    SELECT icu_stay_id,
        unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
            AS event_date
    FROM fluid_events WHERE is_in_scope GROUP BY icu_stay_id
), nets AS (
    SELECT icu_stay_id, event_date AS balance_date, count(row_id) AS event_count,
        coalesce(sum(fluid + blood) - sum(urine + drain), 0) AS net_ml
    FROM days LEFT JOIN fluid_events USING (icu_stay_id, event_date)
    GROUP BY ALL
)
SELECT *, sum(net_ml) OVER stay AS cumulative_net_ml,
    sum(net_ml) OVER (stay ROWS 2 PRECEDING) AS three_day_net_ml
FROM nets
WINDOW stay AS (PARTITION BY icu_stay_id ORDER BY balance_date)
