-- uses: counted_admissions, admission_codes
SELECT year, row_number() OVER (PARTITION BY year ORDER BY readmitted DESC, code)::INT AS rank,
    code AS icd9_code, admitted AS admission_count, readmitted AS readmission_count,
    readmitted / admitted AS readmission_rate
FROM (
    SELECT year(admit_time)::INT AS year, code, count(*) AS admitted,
        count(*) FILTER (is_readmitted) AS readmitted
    FROM counted_admissions JOIN admission_codes USING (hadm_id) GROUP BY ALL
)
WHERE readmitted > 0
QUALIFY rank <= 10
