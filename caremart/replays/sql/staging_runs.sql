-- Which of the two runs stages each row of the incremental sources. Times count as microseconds
-- after their floor, so that every mark starts at 0.
WITH timed AS (
    SELECT 'admissions' AS source, row_id, admit_time AS at_time, store_time FROM admissions
    UNION ALL SELECT 'callout', row_id, create_time, store_time FROM callout
    UNION ALL SELECT 'lab_events', row_id, chart_time, store_time FROM lab_events
    UNION ALL SELECT feed, row_id, event_time, store_time FROM icu_events
        WHERE feed IN ('input_cv', 'input_mv', 'output', 'procedure')
), marked AS (
    SELECT source, row_id, epoch_us(at_time) - epoch_us(TIMESTAMP '2001-01-01') AS mark, store_time
    FROM timed
    UNION ALL SELECT 'diagnoses_icd', row_id, row_id, store_time FROM diagnoses_icd
    UNION ALL SELECT 'transfers', row_id, row_id, store_time FROM transfers
)
SELECT source, row_id, if(store_time < '2009-01-01', 1, 2) AS run_no
FROM marked
WHERE mark > 0
QUALIFY run_no = 1 OR mark > max(if(store_time < '2009-01-01', mark, 0)) OVER (PARTITION BY source)
