-- uses: cursor_positions
SELECT coin_id, snapshot_date,
       coalesce(s.symbol, b.symbol) AS symbol,
       coalesce(s.coin_name, b.coin_name) AS coin_name,
       coalesce(b.current_price, s.current_price) AS current_price,
       coalesce(b.market_cap, s.market_cap) AS market_cap,
       coalesce(b.market_cap_rank, s.market_cap_rank) AS market_cap_rank,
       coalesce(b.clock, s.processed_at) AS processed_at,
       coalesce(s.ingestion_id, b.ingestion_id) AS ingestion_id
FROM silver_snapshots s
FULL JOIN (
    SELECT *, TIMESTAMP '2025-03-31 06:30:00' AS clock, clock::DATE AS snapshot_date
    FROM bronze_coins
    WHERE ingestion_id > (SELECT silver FROM cursor_positions)
      AND symbol || coin_name || current_price || market_cap || market_cap_rank IS NOT NULL
) b USING (coin_id, snapshot_date)
