WITH timed AS (
    SELECT * FROM lab_events WHERE chart_time > '2001-01-01'
), after_first AS (
    SELECT *, 1 AS run_no FROM timed WHERE store_time < '2009-01-01'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT *, 2 FROM timed
    WHERE store_time < '2009-01-02'
        AND chart_time > (SELECT coalesce(max(chart_time), '2001-01-01') FROM after_first)
), after_third AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT *, 3 FROM timed
    WHERE chart_time > (SELECT coalesce(max(chart_time), '2001-01-01') FROM after_second)
)
SELECT * EXCLUDE (store_time) FROM after_third
