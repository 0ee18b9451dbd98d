-- uses: payload_verdicts, cursor_positions
WITH latest AS (
    SELECT coin_id, symbol, coin_name, current_price, market_cap, market_cap_rank, ingestion_id,
           TIMESTAMP '2025-04-01 06:30:00' AS clock
    FROM staging_quotes JOIN payload_verdicts USING (payload)
    WHERE valid AND fits AND ingestion_id > (SELECT bronze FROM cursor_positions)
    QUALIFY ingestion_id = max(ingestion_id) OVER (PARTITION BY coin_id)
)
SELECT * FROM bronze_coins ANTI JOIN latest USING (coin_id)
UNION ALL BY NAME
SELECT n.* EXCLUDE (clock),
       if(b.coin_id IS NULL, clock, b.last_updated) AS last_updated,
       if(b.coin_id IS NULL, clock, b.created_at) AS created_at,
       clock AS updated_at
FROM latest n LEFT JOIN bronze_coins b ON b.coin_id = n.coin_id
