-- uses: ward_spells
-- Every ordered pair of admissions that shared time on a ward.
SELECT DISTINCT a.hadm_id, b.hadm_id AS contact_id
FROM ward_spells a JOIN ward_spells b USING (ward_id)
WHERE a.hadm_id <> b.hadm_id AND a.in_time < b.out_time AND b.in_time < a.out_time
