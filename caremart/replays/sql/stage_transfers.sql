-- uses: staging_runs
SELECT t.* EXCLUDE (store_time), run_no
FROM transfers t JOIN staging_runs USING (row_id)
WHERE source = 'transfers'
