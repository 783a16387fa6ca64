SELECT DISTINCT hadm_id, curr_ward_id AS ward_id, in_time, out_time
FROM transfers
WHERE curr_ward_id IS NOT NULL AND out_time > in_time
