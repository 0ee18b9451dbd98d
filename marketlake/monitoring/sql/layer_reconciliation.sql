-- uses: cursor_positions
SELECT coalesce(b.coin_id, s.coin_id) AS coin_id,
       CASE WHEN b.coin_id IS NULL THEN 'missing_in_bronze'
            WHEN b.ingestion_id > (SELECT silver FROM cursor_positions) THEN 'pending'
            WHEN s.coin_id IS NULL THEN 'missing_in_silver'
            WHEN b.current_price = s.current_price AND b.market_cap = s.market_cap
                AND b.market_cap_rank = s.market_cap_rank THEN 'equal'
            ELSE 'different' END AS verdict,
       b.current_price AS bronze_price, s.current_price AS silver_price, snapshot_date
FROM bronze_coins b
FULL JOIN (
    SELECT DISTINCT ON (coin_id) * FROM silver_snapshots ORDER BY snapshot_date DESC
) s ON b.coin_id = s.coin_id
