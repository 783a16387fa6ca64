-- uses: counted_admissions, coded_diagnoses, dictionary_codes
WITH primaries AS (
    SELECT hadm_id, code FROM coded_diagnoses
    QUALIFY row_id = max(row_id) OVER (PARTITION BY hadm_id, code) AND seq_num = 1
), titles AS (
    SELECT code, upper(rtrim(short_title, ' ')) AS title
    FROM dictionary_codes
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY extract_date DESC, icd9_code DESC) = 1
)
SELECT year(admit_time)::INT AS year, code AS icd9_code, title AS short_title,
    count(*) AS admission_count, count(*) FILTER (has_died) AS death_count,
    avg(has_died::INT) AS mortality_rate
FROM counted_admissions JOIN primaries USING (hadm_id) JOIN titles USING (code)
GROUP BY ALL
