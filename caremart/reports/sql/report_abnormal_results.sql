-- uses: matched_results
SELECT *, abnormal_count / result_count AS abnormal_share,
    sum(abnormal_count) OVER same_category / sum(result_count) OVER same_category
        AS category_abnormal_share
FROM (
    SELECT item_id, label, category, count(*) AS result_count,
        count(*) FILTER (is_abnormal) AS abnormal_count
    FROM matched_results GROUP BY ALL
)
WINDOW same_category AS (PARTITION BY category)
