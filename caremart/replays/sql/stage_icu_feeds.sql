-- uses: staging_runs
SELECT feed, row_id, subject_id, hadm_id, icu_stay_id, item_id, cg_id, event_time,
    if(feed IN ('input_mv', 'procedure'), end_time, NULL) AS end_time,
    if(feed IN ('input_cv', 'input_mv'), amount, NULL) AS amount,
    if(feed IN ('input_cv', 'input_mv'), amount_uom, NULL) AS amount_uom,
    if(feed IN ('input_cv', 'input_mv'), rate, NULL) AS rate,
    if(feed IN ('input_cv', 'input_mv'), rate_uom, NULL) AS rate_uom,
    if(feed = 'input_mv', patient_weight, NULL) AS patient_weight,
    if(feed = 'input_mv', total_amount, NULL) AS total_amount,
    if(feed = 'input_mv', total_amount_uom, NULL) AS total_amount_uom,
    if(feed IN ('output', 'procedure'), value, NULL) AS value,
    if(feed IN ('output', 'procedure'), value_uom, NULL) AS value_uom,
    if(feed = 'procedure', location, NULL) AS location,
    if(feed = 'procedure', location_category, NULL) AS location_category,
    run_no
FROM icu_events JOIN staging_runs USING (row_id)
WHERE source = feed
