-- uses: folded_runs, metric_on_record
SELECT run_id, dag_id, start_time, end_time, duration_seconds, status, error_message,
       counts[1] AS records_extracted, counts[2] AS records_valid, counts[3] AS records_invalid
FROM (
    SELECT *,
           [CASE status WHEN 'success' THEN n WHEN 'failed' THEN nullif(n, 0) END
            FOR n IN if(metric_id IS NULL, [0, 0, 0], [total_records, valid_records, invalid_records])]
               AS counts
    FROM folded_runs LEFT JOIN metric_on_record USING (run_id)
)
