-- uses: gold_market_dominance
SELECT month_start, from_tier, to_tier, count(*) AS transitions, count(DISTINCT coin_id) AS coins,
       transitions / sum(transitions) OVER (PARTITION BY month_start, from_tier) AS probability
FROM (
    SELECT coin_id, date_trunc('month', snapshot_date)::DATE AS month_start,
           lag(market_cap_tier) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS from_tier,
           market_cap_tier AS to_tier
    FROM gold_market_dominance
)
WHERE from_tier IS NOT NULL
GROUP BY month_start, from_tier, to_tier
