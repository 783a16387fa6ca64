-- uses: ward_spells, ward_contacts
WITH RECURSIVE reached (hadm_id, origin) AS (
    SELECT hadm_id, hadm_id FROM ward_spells
    WHERE hadm_id NOT IN (SELECT hadm_id FROM ward_contacts WHERE contact_id < hadm_id)
    UNION
    SELECT contact_id, origin FROM reached JOIN ward_contacts USING (hadm_id)
)
SELECT hadm_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY hadm_id
