-- Input and output events with their volume in each bucket.
SELECT e.*, e.event_time::DATE AS event_date, strftime(e.event_time, '%Y%m%d')::INT AS date_sk,
    upper(rtrim(i.category, ' ')) AS item_category,
    coalesce(CASE feed WHEN 'input_cv' THEN amount WHEN 'input_mv' THEN total_amount
        ELSE value END, 0) AS volume,
    if(feed <> 'output' AND i.category ILIKE '%intake%', volume, 0) AS fluid,
    if(feed <> 'output' AND i.category ILIKE '%blood%', volume, 0) AS blood,
    if(feed = 'output' AND i.category ILIKE '%urine%', volume, 0) AS urine,
    if(feed = 'output' AND i.category ILIKE '%drain%', volume, 0) AS drain,
    year(e.event_time) BETWEEN 2001 AND 2013
        AND icu_stay_id IN (SELECT icu_stay_id FROM icu_stays) AS is_in_scope
FROM icu_events e LEFT JOIN d_items i USING (item_id)
WHERE feed IN ('input_cv', 'input_mv', 'output')
    AND icu_stay_id IS NOT NULL AND event_time IS NOT NULL
