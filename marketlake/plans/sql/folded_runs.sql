-- One row per run, from its notices.
WITH runs AS (
    SELECT run_id, min(dag_id) AS dag_id, min(event_ts) FILTER (status = 'running') AS start_time,
           count(DISTINCT event_id) AS events
    FROM run_events
    GROUP BY run_id
),
endings AS (
    SELECT DISTINCT ON (run_id) run_id, event_ts, status, task_id, error_text
    FROM run_events
    WHERE status IN ('success', 'failed')
    ORDER BY event_ts DESC, event_id DESC
)
SELECT run_id, dag_id, start_time, event_ts AS end_time,
       round_even((epoch_us(event_ts) - epoch_us(start_time)) / 1e6, 0)::INT AS duration_seconds,
       coalesce(status, 'running') AS status,
       CASE WHEN status = 'failed' THEN coalesce(task_id, 'unknown') END AS failed_task,
       '[task: ' || failed_task || '] ' || coalesce(error_text, 'Unknown error') AS error_message,
       events
FROM runs LEFT JOIN endings USING (run_id)
