-- uses: numbered_elements, payload_verdicts, cursor_positions
-- The daily history after one scheduled run; empty if the quality gate fails.
WITH unread AS (
    SELECT ingestion_id, r.payload, valid
    FROM (
        SELECT ingestion_id, payload FROM landing_quotes
        UNION ALL SELECT ingestion_id, payload FROM numbered_elements
    ) r
    JOIN payload_verdicts v ON r.payload IS NOT DISTINCT FROM v.payload
    WHERE ingestion_id > (SELECT quality FROM cursor_positions)
),
staged AS (
    SELECT ingestion_id, payload FROM staging_quotes
    UNION ALL
    SELECT ingestion_id, payload FROM unread ANTI JOIN staging_quotes USING (ingestion_id) WHERE valid
),
quoted AS (
    SELECT coin_id, symbol, coin_name, current_price, market_cap, market_cap_rank, ingestion_id
    FROM staged JOIN payload_verdicts USING (payload)
    WHERE valid AND fits AND ingestion_id > (SELECT bronze FROM cursor_positions)
    QUALIFY ingestion_id = max(ingestion_id) OVER (PARTITION BY coin_id)
),
changed AS (
    SELECT *, DATE '2025-04-30' AS snapshot_date
    FROM (FROM quoted UNION ALL BY NAME FROM bronze_coins ANTI JOIN quoted USING (coin_id))
    WHERE ingestion_id > (SELECT silver FROM cursor_positions)
      AND symbol || coin_name || current_price || market_cap || market_cap_rank IS NOT NULL
)
SELECT coin_id, snapshot_date,
       coalesce(s.symbol, b.symbol) AS symbol,
       coalesce(s.coin_name, b.coin_name) AS coin_name,
       coalesce(b.current_price, s.current_price) AS current_price,
       coalesce(b.market_cap, s.market_cap) AS market_cap,
       coalesce(b.market_cap_rank, s.market_cap_rank) AS market_cap_rank,
       coalesce(s.ingestion_id, b.ingestion_id) AS ingestion_id
FROM silver_snapshots s FULL JOIN changed b USING (coin_id, snapshot_date)
WHERE (
    SELECT count(*) = 0 OR round_even(10000 * count(*) FILTER (valid) / count(*), 0) >= 9500
    FROM unread
)
