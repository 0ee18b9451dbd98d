-- uses: gold_market_dominance
SELECT n.snapshot_date, n.coin_id, n.dominance_pct,
       try_cast(n.dominance_pct - e.dominance_pct AS DECIMAL(10, 4)) AS dominance_change,
       e.market_cap_rank::BIGINT - n.market_cap_rank AS rank_gain,
       n.market_cap_tier, e.market_cap_tier AS previous_tier
FROM gold_market_dominance n
JOIN gold_market_dominance e ON e.coin_id = n.coin_id AND e.snapshot_date = n.snapshot_date - 7
