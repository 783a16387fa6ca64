-- The rows of the diagnosis dictionary with the comparable form of their code.
SELECT *,
    upper(rtrim(if(ends_with(icd9_code, chr(13)), replace(icd9_code, chr(13), ''), icd9_code), ' '))
        AS code
FROM d_icd_diagnoses
