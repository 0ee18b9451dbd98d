-- uses: folded_runs, metric_on_record
WITH own AS (
    SELECT DISTINCT ON (run_id) * FROM quality_log ORDER BY execution_timestamp DESC, metric_id DESC
)
SELECT run_id, dag_id, start_time, end_time, duration_seconds, status, error_message, metric_id,
       counts[1] AS records_extracted, counts[2] AS records_valid, counts[3] AS records_invalid,
       run_id IN (SELECT run_id FROM metric_on_record WHERE author IS DISTINCT FROM run_id)
           AS misattributed
FROM (
    SELECT *,
           [CASE status WHEN 'success' THEN n WHEN 'failed' THEN nullif(n, 0) END
            FOR n IN if(metric_id IS NULL, [0, 0, 0], [total_records, valid_records, invalid_records])]
               AS counts
    FROM folded_runs LEFT JOIN own USING (run_id)
)
