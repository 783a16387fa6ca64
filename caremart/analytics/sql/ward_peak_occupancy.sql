-- uses: ward_spells
WITH steps AS (
    SELECT ward_id, at_time, sum(sum(change)) OVER ward AS occupancy,
        epoch(lead(at_time) OVER ward - at_time) AS lasts
    FROM (
        SELECT ward_id, in_time AS at_time, 1 AS change FROM ward_spells
        UNION ALL SELECT ward_id, out_time, -1 FROM ward_spells
    )
    GROUP BY ward_id, at_time
    WINDOW ward AS (PARTITION BY ward_id ORDER BY at_time)
), totals AS (
    SELECT ward_id, count(*) AS spell_count, sum(epoch(out_time - in_time)) / 3600 AS bed_hours
    FROM ward_spells GROUP BY ALL
)
SELECT ward_id, spell_count, max(occupancy)::BIGINT AS peak_occupancy,
    first(at_time ORDER BY occupancy DESC, at_time) AS peak_time, bed_hours,
    sum(lasts) FILTER (occupancy > 0) / 3600 AS occupied_hours
FROM steps JOIN totals USING (ward_id)
GROUP BY ALL
