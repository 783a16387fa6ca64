-- uses: ward_contacts
WITH RECURSIVE walks (hadm_id, hops, index_hadm_id) AS (
    SELECT hadm_id, 0, hadm_id FROM callout WHERE request_mrsa = 1
    UNION
    SELECT contact_id, hops + 1, min(index_hadm_id)
    FROM walks JOIN ward_contacts USING (hadm_id)
    WHERE hops < 3
    GROUP BY ALL
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY hops, index_hadm_id) = 1
