WITH described AS (
    SELECT *, year(admit_time)::VARCHAR AS y, upper(rtrim(admission_type, ' ')) AS t,
        upper(rtrim(insurance, ' ')) AS i, if(isodow(admit_time) > 5, 'WEEKEND', 'WEEKDAY') AS d
    FROM admissions
)
SELECT coalesce(y, 'all') AS admit_year, coalesce(t, 'all') AS admission_type,
    coalesce(i, 'all') AS insurance, coalesce(d, 'all') AS day_kind,
    count(*) AS admission_count, count(DISTINCT subject_id) AS patient_count,
    count(*) FILTER (hospital_expire_flag = 1) AS death_count,
    avg(date_diff('minute', admit_time, disch_time)) / 1440 AS mean_stay_days
FROM described
GROUP BY CUBE (y, t, i, d)
HAVING count(*) > 0
