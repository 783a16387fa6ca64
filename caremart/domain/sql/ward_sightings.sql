-- Each pairing of a ward with a care unit, when it held and when its row became visible.
SELECT ward_id, trim(unit, ' ') AS care_unit, seen_at, visible_from, transfer_row_id
FROM (
    SELECT curr_ward_id, curr_careunit, coalesce(out_time, in_time), store_time, row_id
    FROM transfers
    UNION ALL
    SELECT prev_ward_id, prev_careunit, coalesce(out_time, in_time), store_time, row_id
    FROM transfers
    UNION ALL
    SELECT first_ward_id, first_care_unit, in_time, in_time, NULL FROM icu_stays
    UNION ALL
    SELECT last_ward_id, last_care_unit, coalesce(out_time, in_time), in_time, NULL FROM icu_stays
) AS t (ward_id, unit, seen_at, visible_from, transfer_row_id)
WHERE ward_id IS NOT NULL AND trim(unit, ' ') <> ''
