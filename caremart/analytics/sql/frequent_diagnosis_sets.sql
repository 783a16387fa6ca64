-- uses: admission_codes
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT hadm_id) AS n, greatest(5, n / 200) AS needed FROM admission_codes
), holders (hadm_id, members) AS (
    SELECT hadm_id, [code] FROM admission_codes, baskets
    QUALIFY count(*) OVER (PARTITION BY code) >= needed
    UNION ALL
    SELECT hadm_id, list_append(members, code)
    FROM holders JOIN admission_codes USING (hadm_id), baskets
    WHERE code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, code) >= needed
)
SELECT array_to_string(members, ',') AS codes, len(members)::INT AS set_size,
    count(*) AS admission_count, count(*) / n AS support
FROM holders, baskets
GROUP BY members, n
