-- uses: admission_codes
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS code_count FROM admission_codes
)
SELECT *,
    pair_count::DOUBLE * (SELECT count(DISTINCT hadm_id) FROM admission_codes)
        / (count_a::DOUBLE * count_b) AS lift,
    pair_count / (count_a + count_b - pair_count) AS jaccard
FROM (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_count,
        a.code_count AS count_a, b.code_count AS count_b
    FROM counted a JOIN counted b ON a.hadm_id = b.hadm_id AND a.code < b.code
    GROUP BY ALL
)
WHERE pair_count >= 5
