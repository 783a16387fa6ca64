-- uses: admission_fact_candidates
-- Without admission_sk, whose values are arbitrary.
SELECT * EXCLUDE (run_no, ends_before_next)
FROM admission_fact_candidates
WHERE ends_before_next
QUALIFY run_no = max(run_no) OVER (PARTITION BY admission_id)
