SELECT r.row_id, patient_id, chart_time,
    first(hadm_id ORDER BY admit_time DESC, a.row_id DESC) AS hadm_id,
    count(a.row_id) AS candidate_count
FROM lab_events r LEFT JOIN admissions a
    ON subject_id = patient_id AND chart_time BETWEEN admit_time AND disch_time
WHERE admission_id IS NULL
GROUP BY ALL
