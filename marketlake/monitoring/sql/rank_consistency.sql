SELECT snapshot_date, coin_id, market_cap_rank,
       rank() OVER (PARTITION BY snapshot_date ORDER BY market_cap DESC) AS computed_rank,
       market_cap_rank - computed_rank AS rank_gap,
       count(*) OVER (PARTITION BY snapshot_date, market_cap_rank) AS coins_at_rank
FROM silver_snapshots
QUALIFY rank_gap <> 0 OR coins_at_rank > 1
