-- uses: typed_quotes, batch_quality_metrics
-- The daily history that the batches which pass the gate give on their own.
SELECT coin_id, created_at::DATE AS snapshot_date, symbol, coin_name,
       current_price, market_cap, market_cap_rank,
       first_value(q.ingestion_id) OVER opening AS ingestion_id,
       q.ingestion_id AS last_ingestion_id
FROM typed_quotes q
WHERE created_at IN (SELECT batch_ts FROM batch_quality_metrics WHERE passed)
WINDOW opening AS (PARTITION BY coin_id, created_at::DATE ORDER BY created_at, q.ingestion_id DESC)
QUALIFY q.ingestion_id = max(q.ingestion_id) OVER (PARTITION BY coin_id, created_at::DATE)
