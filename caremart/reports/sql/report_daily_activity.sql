-- uses: counted_admissions
WITH days AS (
    SELECT unnest(range(DATE '2001-01-01', DATE '2014-01-01', INTERVAL 1 DAY))::DATE AS full_date
), events (full_date, kind) AS (
    SELECT admit_time::DATE, 'admission' FROM counted_admissions
    UNION ALL SELECT disch_time::DATE, if(hospital_expire_flag = 1, 'death', 'discharge')
        FROM counted_admissions
    UNION ALL SELECT create_time::DATE, 'bed_request' FROM callout
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_sk, full_date, year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
    monthname(full_date) AS month_name, day(full_date)::INT AS day,
    dayofweek(full_date)::INT + 1 AS day_of_week, dayname(full_date) AS day_name,
    isodow(full_date) >= 6 AS is_weekend,
    count(*) FILTER (kind = 'admission') AS admission_count,
    count(*) FILTER (kind = 'discharge') AS discharge_count,
    count(*) FILTER (kind = 'death') AS death_count,
    count(*) FILTER (kind = 'bed_request') AS bed_request_count
FROM days LEFT JOIN events USING (full_date)
GROUP BY full_date
