-- uses: staging_runs
-- Without log_id and logged_at, which depend on when the loads finish.
SELECT r.run_no, s.source, 'INCREMENTAL LOAD' AS action_name,
    (SELECT count(*) FROM staging_runs x WHERE x.run_no = r.run_no AND x.source = s.source)
        AS affected_rows
FROM unnest([1, 2, 3]) AS r (run_no),
    unnest(['admissions', 'callout', 'lab_events', 'diagnoses_icd', 'transfers', 'input_cv',
        'input_mv', 'output', 'procedure']) AS s (source)
