WITH counted AS (
    SELECT *, upper(rtrim(icd9_code, ' ')) AS code,
        [upper(rtrim(short_title, ' ')), upper(rtrim(long_title, ' '))] AS titles
    FROM d_icd_diagnoses
    QUALIFY row_number() OVER (PARTITION BY extract_date, code ORDER BY icd9_code DESC) = 1
), changes AS (
    SELECT * FROM counted
    QUALIFY titles IS DISTINCT FROM lag(titles) OVER (PARTITION BY code ORDER BY extract_date)
), members AS (
    SELECT min(extract_date) AS added_on, arg_min(icd9_code, extract_date) AS icd9_code,
        arg_max(short_title, extract_date) AS short_title,
        arg_max(long_title, extract_date) AS long_title
    FROM changes GROUP BY code
)
SELECT row_number() OVER (ORDER BY added_on, icd9_code) AS diagnosis_sk, * EXCLUDE (added_on)
FROM members
UNION ALL
SELECT -1, 'Unk', 'Unknown', 'Unknown Diagnosis Code'
