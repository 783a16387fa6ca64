-- uses: coded_diagnoses, flagged_results
SELECT id AS patient_id,
    (SELECT count(*) FROM admissions WHERE subject_id = id) AS admission_count,
    (SELECT min(admit_time) FROM admissions WHERE subject_id = id) AS first_admit_time,
    (SELECT max(disch_time) FROM admissions WHERE subject_id = id) AS last_disch_time,
    (SELECT count(*) FROM icu_stays WHERE subject_id = id) AS icu_stay_count,
    (SELECT coalesce(sum(date_diff('hour', in_time, out_time)), 0)::BIGINT
        FROM icu_stays WHERE subject_id = id) AS icu_hours,
    (SELECT count(*) FROM callout WHERE subject_id = id) AS callout_count,
    (SELECT coalesce(list_sort(list(DISTINCT code)), [])
        FROM coded_diagnoses WHERE subject_id = id AND code IS NOT NULL) AS diagnosis_codes,
    (SELECT count(*) FROM flagged_results r WHERE r.patient_id = id) AS lab_count,
    (SELECT count(*) FROM flagged_results r WHERE r.patient_id = id AND is_abnormal)
        AS abnormal_lab_count
FROM (SELECT subject_id AS id FROM patients)
