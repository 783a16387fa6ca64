-- uses: matched_results, load_dim_lab_items
-- Without lab_event_sk, whose values are arbitrary.
SELECT row_id, valid_from AS item_valid_from, date_sk, patient_id, item_id, admission_id,
    value_num, value AS value_text, value_uom AS value_unit, flag
FROM matched_results JOIN load_dim_lab_items USING (item_id)
WHERE store_time < '2009-01-01' AND row_id > 0 AND valid_from < '2009-01-01'
    OR row_id > (SELECT greatest(max(row_id), 0) FROM lab_events WHERE store_time < '2009-01-01')
