-- uses: typed_quotes
SELECT coin_id, symbol, coin_name, current_price, market_cap, market_cap_rank, ingestion_id,
       min(created_at) OVER (PARTITION BY coin_id) AS last_updated, created_at AS updated_at
FROM typed_quotes
QUALIFY ingestion_id = max(ingestion_id) OVER (PARTITION BY coin_id)
