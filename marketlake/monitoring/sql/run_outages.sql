-- uses: folded_runs
WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'success') OVER feed AS stretch,
           lead(end_time) OVER feed AS next_end
    FROM folded_runs
    WHERE status <> 'running' AND dag_id IS NOT NULL
    WINDOW feed AS (PARTITION BY dag_id ORDER BY end_time, run_id)
)
SELECT first(run_id ORDER BY end_time, run_id) AS first_run_id, dag_id,
       min(end_time) AS failed_at, count(*) AS failed_runs,
       last(next_end ORDER BY end_time, run_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS outage_seconds
FROM ordered
WHERE status = 'failed'
GROUP BY dag_id, stretch
