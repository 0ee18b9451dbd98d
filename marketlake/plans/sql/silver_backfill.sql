-- uses: typed_quotes
SELECT coin_id, created_at::DATE AS snapshot_date,
       first_value(symbol) OVER opening AS symbol,
       first_value(coin_name) OVER opening AS coin_name,
       current_price, market_cap, market_cap_rank, created_at AS processed_at,
       first_value(q.ingestion_id) OVER opening AS ingestion_id,
       q.ingestion_id AS last_ingestion_id
FROM typed_quotes q
WINDOW opening AS (PARTITION BY coin_id, created_at::DATE ORDER BY created_at, q.ingestion_id DESC)
QUALIFY q.ingestion_id = max(q.ingestion_id) OVER (PARTITION BY coin_id, created_at::DATE)
