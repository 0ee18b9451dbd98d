-- uses: folded_runs
-- The newest quality row, of any run, at each run's end.
SELECT r.run_id, q.metric_id, q.run_id AS author, total_records, valid_records, invalid_records
FROM folded_runs r
ASOF JOIN (
    SELECT DISTINCT ON (execution_timestamp) * FROM quality_log ORDER BY metric_id DESC
) q ON r.end_time >= q.execution_timestamp
