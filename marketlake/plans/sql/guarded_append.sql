-- uses: checked_rows
WITH offered AS (
    SELECT 'staging' AS target, source_name AS feed, created_at::DATE AS load_date,
           ingestion_id IN (SELECT ingestion_id FROM staging_quotes) AS existing,
           count(*) OVER (PARTITION BY ingestion_id) > 1 AS repeated
    FROM checked_rows WHERE valid
    UNION ALL
    SELECT 'runs', dag_id, event_ts::DATE, false, count(*) OVER (PARTITION BY run_id) > 1
    FROM run_events WHERE status = 'running'
)
SELECT target, feed, load_date, count(*) AS offered_rows,
       count(*) FILTER (existing) AS existing_rows,
       count(*) FILTER (repeated) AS repeated_rows,
       existing_rows + repeated_rows = 0 AS accepted,
       if(accepted, offered_rows, 0) AS written_rows
FROM offered
GROUP BY target, feed, load_date
