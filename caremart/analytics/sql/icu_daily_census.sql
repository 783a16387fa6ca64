SELECT upper(trim(first_care_unit, ' ')) AS care_unit, day_start::DATE AS census_date,
    count(*) FILTER (in_time <= day_start AND out_time > day_start) AS midnight_census,
    count(*) FILTER (in_time <= day_start AND out_time IS NULL) AS unclosed_stays,
    count(*) FILTER (in_time::DATE = day_start) AS entries,
    count(*) FILTER (out_time::DATE = day_start) AS exits
FROM icu_stays,
    generate_series(DATE '2001-01-01', DATE '2013-12-31', INTERVAL 1 DAY) AS days (day_start)
WHERE coalesce(out_time >= in_time, true)
GROUP BY ALL
