-- uses: staging_runs
SELECT c.* EXCLUDE (request_tele, request_resp, request_cdiff, request_mrsa, request_vre,
    store_time), run_no
FROM callout c JOIN staging_runs USING (row_id)
WHERE source = 'callout'
