-- uses: checked_rows
SELECT coin_id, source_time, count(*) AS copies, count(DISTINCT created_at) AS batches,
       min(ingestion_id) AS first_ingestion_id, max(ingestion_id) AS last_ingestion_id,
       count(DISTINCT (current_price, market_cap, market_cap_rank)) > 1 AS conflicting
FROM checked_rows
WHERE valid AND fits AND source_time IS NOT NULL
GROUP BY coin_id, source_time
HAVING copies > 1
