-- uses: ward_sightings
WITH wards AS (
    SELECT ward_id, care_unit, if(visible_from < '2009-01-01', 1, 2) AS run_no
    FROM ward_sightings
    QUALIFY row_number() OVER (
        PARTITION BY ward_id ORDER BY run_no, seen_at DESC NULLS LAST, care_unit) = 1
)
SELECT row_number() OVER (ORDER BY run_no, ward_id) AS facility_sk, ward_id, care_unit FROM wards
UNION ALL
SELECT -1, -1, 'Unknown'
