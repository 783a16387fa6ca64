-- uses: flagged_results
-- Results in the calendar, of a known patient and test, with the test's latest description.
SELECT r.*, strftime(chart_time, '%Y%m%d')::INT AS date_sk, t.label, t.category
FROM flagged_results r
JOIN (
    SELECT item_id, upper(rtrim(arg_max(label, extract_date), ' ')) AS label,
        upper(rtrim(arg_max(category, extract_date), ' ')) AS category
    FROM d_lab_items GROUP BY item_id
) t USING (item_id)
WHERE year(chart_time) BETWEEN 2001 AND 2013 AND patient_id IN (SELECT subject_id FROM patients)
