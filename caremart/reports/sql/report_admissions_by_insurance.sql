-- uses: counted_admissions, ordered_admissions
SELECT upper(rtrim(latest.insurance, ' ')) AS insurance, count(*) AS admission_count,
    count(DISTINCT subject_id) AS patient_count,
    count(*) / sum(count(*)) OVER () AS admission_share,
    avg(is_readmitted::INT) AS readmission_rate, avg(stay_days)::DOUBLE AS mean_stay_days
FROM counted_admissions JOIN ordered_admissions latest USING (subject_id)
WHERE latest.next_hadm_id IS NULL
GROUP BY 1
