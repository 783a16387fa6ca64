-- uses: coverage_states
SELECT * FROM coverage_states WHERE action IS NOT NULL
