-- uses: gold_market_summary, gold_top_performers, gold_market_dominance
-- The three reports side by side, fully recomputed.
SELECT snapshot_date, coin_id, previous_price, price_change_pct, performance_label, dominance_pct,
       market_cap_tier, total_coins, s.total_market_cap, avg_price, top_coin_id
FROM gold_top_performers
JOIN gold_market_dominance USING (snapshot_date, coin_id)
JOIN gold_market_summary s USING (snapshot_date)
