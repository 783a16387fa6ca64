-- uses: dictionary_codes
-- Diagnoses with the cleaned code, its comparable form and the day the dictionary first had it.
WITH cleaned AS (
    SELECT *,
        CASE WHEN ends_with(icd9_code, chr(13)) THEN replace(icd9_code, chr(13), '')
            ELSE icd9_code END AS cleaned_code,
        upper(rtrim(cleaned_code, ' ')) AS code
    FROM diagnoses_icd
), dictionary AS (
    SELECT code, min(extract_date) AS known_from FROM dictionary_codes GROUP BY ALL
)
SELECT * FROM cleaned LEFT JOIN dictionary USING (code)
