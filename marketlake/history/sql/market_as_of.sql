-- uses: typed_quotes
SELECT DISTINCT ON (as_of, coin_id)
       as_of, coin_id, symbol, coin_name, current_price, market_cap, market_cap_rank, ingestion_id,
       created_at AS landed_at
FROM generate_series(TIMESTAMP '2025-04-07 09:00', TIMESTAMP '2025-04-21 09:00', INTERVAL 7 DAY)
    instants(as_of)
JOIN typed_quotes ON created_at <= as_of
ORDER BY ingestion_id DESC
