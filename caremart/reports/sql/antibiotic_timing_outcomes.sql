-- uses: reported_stays, treatment_events
WITH doses AS (
    SELECT icu_stay_id, count(*) AS dose_count, min(event_time) AS first_dose
    FROM treatment_events WHERE is_antibiotic GROUP BY ALL
), delays AS (
    SELECT *, date_diff('hour', in_time, first_dose) AS delay
    FROM reported_stays LEFT JOIN doses USING (icu_stay_id)
)
SELECT upper(trim(first_care_unit, ' ')) AS care_unit,
    CASE WHEN dose_count IS NULL THEN 'none' WHEN delay IS NULL THEN 'untimed'
        WHEN delay < 0 THEN 'before' WHEN delay < 2 THEN '0-1' WHEN delay < 4 THEN '2-3'
        WHEN delay < 7 THEN '4-6' ELSE '7+' END AS timing,
    count(*) AS stay_count, count(*) FILTER (hospital_expire_flag = 1) AS death_count,
    death_count / stay_count AS mortality_rate, avg(icu_hours) AS mean_icu_hours
FROM delays
GROUP BY 1, 2
