-- uses: folded_runs
WITH metrics AS (SELECT dag_id, q.* FROM quality_log q JOIN folded_runs USING (run_id)),
newest AS (
    SELECT DISTINCT ON (dag_id) * FROM metrics ORDER BY execution_timestamp DESC, metric_id DESC
)
SELECT dag_id, metric_id,
       if(metric_id IS NULL, 0, total_records) AS total_records,
       if(metric_id IS NULL, 0, valid_records) AS valid_records,
       if(metric_id IS NULL, 0, invalid_records) AS invalid_records,
       (SELECT count(*) FROM metrics m WHERE m.dag_id = f.dag_id) AS metric_rows,
       (SELECT 100 * sum(m.valid_records) / nullif(sum(m.total_records), 0) FROM metrics m
        WHERE m.dag_id = f.dag_id AND m.valid_records IS NOT NULL AND m.total_records IS NOT NULL)
           AS overall_score
FROM (SELECT DISTINCT dag_id FROM folded_runs WHERE dag_id IS NOT NULL) f
LEFT JOIN newest USING (dag_id)
