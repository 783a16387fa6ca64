SELECT e.*,
    coalesce(feed = 'procedure' AND i.category ILIKE '%respiratory%', false) AS is_ventilation,
    coalesce(feed = 'procedure' AND i.label ILIKE '%dialysis%', false) AS is_dialysis,
    coalesce(feed = 'input_mv' AND i.label ILIKE '%antibiotic%', false) AS is_antibiotic
FROM icu_events e JOIN d_items i USING (item_id)
