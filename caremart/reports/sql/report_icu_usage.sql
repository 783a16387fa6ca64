-- uses: reported_stays, treatment_events
SELECT year(in_time)::INT AS year, month(in_time)::INT AS month, count(*) AS stay_count,
    count(*) - count(out_time) AS open_stay_count, sum(icu_hours)::BIGINT AS total_icu_hours,
    avg(icu_hours) AS mean_icu_hours,
    avg(if(icu_stay_id IN (SELECT icu_stay_id FROM treatment_events WHERE is_ventilation), 1, 0))
        AS ventilated_share
FROM reported_stays
GROUP BY 1, 2
