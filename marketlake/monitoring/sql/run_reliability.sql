-- uses: folded_runs
SELECT dag_id, count(*) AS runs,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'failed') AS failures,
       count(*) FILTER (status = 'running') AS still_running,
       successes / nullif(successes + failures, 0) AS success_rate,
       median(duration_seconds::DOUBLE) FILTER (status = 'success') AS median_seconds,
       (SELECT failed_task FROM folded_runs f WHERE f.dag_id = r.dag_id AND status = 'failed'
        GROUP BY failed_task ORDER BY count(*) DESC, failed_task LIMIT 1) AS worst_task,
       coalesce(max(slot) - min(slot) + 1 - count(DISTINCT slot), 0) AS missed_slots
FROM (SELECT *, floor(epoch(start_time) / 21600)::BIGINT AS slot FROM folded_runs) r
WHERE dag_id IS NOT NULL
GROUP BY dag_id
