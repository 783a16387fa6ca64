-- uses: admission_fact_candidates
-- Without admission_sk, whose values are arbitrary.
SELECT * EXCLUDE (run_no, ends_before_next)
FROM admission_fact_candidates
WHERE run_no = 2 AND coalesce(ends_before_next, true)
