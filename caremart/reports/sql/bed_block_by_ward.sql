SELECT coalesce(submit_ward_id, -1) AS submit_ward_id, year(create_time)::INT AS year,
    count(*) AS request_count, avg((wait > 360)::INT) AS severe_share,
    avg((lower(rtrim(acknowledge_status, ' ')) = 'unacknowledged')::INT) AS unacknowledged_share,
    avg(date_diff('minute', create_time, acknowledge_time)) AS mean_acknowledge_minutes,
    quantile_cont(wait, 0.5) AS median_wait_minutes, quantile_cont(wait, 0.9) AS p90_wait_minutes
FROM (SELECT *, date_diff('minute', create_time, outcome_time) AS wait FROM callout)
GROUP BY 1, 2
