-- uses: stage_services
WITH spells AS (
    SELECT hadm_id, coalesce(upper(rtrim(curr_service, ' ')), 'UNKNOWN') AS service,
        date_diff('minute', transfer_time, lead(transfer_time, 1, disch_time)
            OVER (PARTITION BY hadm_id ORDER BY transfer_time, s.row_id)) AS length
    FROM stage_services s JOIN admissions USING (hadm_id)
)
SELECT service, count(*) AS spell_count, count(DISTINCT hadm_id) AS admission_count,
    sum(length)::BIGINT AS total_minutes, quantile_cont(length, 0.5) AS median_minutes,
    quantile_cont(length, 0.9) AS p90_minutes
FROM spells
WHERE length >= 0
GROUP BY service
