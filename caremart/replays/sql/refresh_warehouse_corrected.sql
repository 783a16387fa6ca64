-- uses: corrected_totals
SELECT * FROM corrected_totals WHERE run_no <= 2
