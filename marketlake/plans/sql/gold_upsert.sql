-- uses: gold_top_performers, gold_market_summary, gold_reports over new_snapshots
SELECT snapshot_date, coin_id, p.previous_price, p.price_change_pct, p.performance_label,
       n.dominance_pct, n.market_cap_tier, n.total_coins, n.total_market_cap, n.avg_price,
       s.top_coin_id
FROM gold_reports n
JOIN gold_top_performers p USING (snapshot_date, coin_id)
JOIN gold_market_summary s USING (snapshot_date)
