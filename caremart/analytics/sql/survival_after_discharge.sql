WITH followed AS (
    SELECT upper(rtrim(discharge_location, ' ')) AS location, dod IS NOT NULL AS has_died,
        coalesce(dod, greatest((SELECT max(dod) FROM patients),
            (SELECT max(disch_time) FROM admissions)))::DATE - disch_time::DATE AS day
    FROM admissions a JOIN patients USING (subject_id)
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admit_time, a.row_id) = 1
        AND hospital_expire_flag IS DISTINCT FROM 1 AND day >= 0
), days AS (
    SELECT location AS discharge_location, day::INT AS day,
        sum(count(*)) OVER (PARTITION BY location ORDER BY day DESC)::BIGINT AS at_risk,
        count(*) FILTER (has_died) AS death_count, count(*) FILTER (NOT has_died) AS censored_count
    FROM followed GROUP BY location, day
)
SELECT *,
    product(1 - death_count / at_risk) OVER (PARTITION BY discharge_location ORDER BY day)
        AS survival
FROM days
