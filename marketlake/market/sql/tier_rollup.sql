-- uses: gold_top_performers, gold_market_dominance
SELECT snapshot_date, tier AS market_cap_tier, count(*) AS coins, sum(cap) AS market_cap,
       100 * (sum(cap) / nullif(any_value(day_cap), 0)) AS share_pct,
       count(*) FILTER (performance_label = 'gainer') AS gainers,
       count(*) FILTER (performance_label = 'loser') AS losers
FROM (
    SELECT snapshot_date, market_cap AS cap, performance_label,
           sum(market_cap) OVER (PARTITION BY snapshot_date) AS day_cap,
           unnest([market_cap_tier, 'all']) AS tier
    FROM gold_top_performers JOIN gold_market_dominance USING (snapshot_date, coin_id)
)
GROUP BY snapshot_date, tier
