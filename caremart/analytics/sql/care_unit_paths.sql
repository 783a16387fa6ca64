WITH entered AS (
    SELECT hadm_id, in_time, row_id,
        coalesce(nullif(upper(trim(curr_careunit, ' ')), ''), 'UNKNOWN') AS unit
    FROM transfers
    WHERE in_time IS NOT NULL AND curr_ward_id IS NOT NULL
    QUALIFY unit IS DISTINCT FROM lag(unit) OVER (PARTITION BY hadm_id ORDER BY in_time, row_id)
), paths AS (
    SELECT hadm_id, string_agg(unit, '>' ORDER BY in_time, row_id) AS path FROM entered GROUP BY ALL
)
SELECT path, count(*) AS admission_count,
    count(*) FILTER (hospital_expire_flag = 1) AS death_count,
    count(*) / sum(count(*)) OVER () AS admission_share
FROM paths JOIN admissions USING (hadm_id)
GROUP BY path
