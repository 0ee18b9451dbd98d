-- uses: folded_runs
SELECT * EXCLUDE (failed_task) FROM folded_runs
