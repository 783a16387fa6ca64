-- uses: matched_results
SELECT row_id, date_sk, patient_id, item_id, label AS test_label, category, admission_id,
    value_num, value AS value_text, value_uom AS value_unit, flag
FROM matched_results
