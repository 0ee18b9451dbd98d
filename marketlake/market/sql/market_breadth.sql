-- uses: gold_top_performers
SELECT snapshot_date,
       count(*) FILTER (performance_label = 'gainer') AS gainers,
       count(*) FILTER (performance_label = 'loser') AS losers,
       count(*) FILTER (performance_label = 'neutral') AS neutrals,
       (sum(gainers - losers) OVER (ORDER BY snapshot_date))::BIGINT AS advance_decline,
       median(price_change_pct::DOUBLE) AS median_change_pct,
       count(*) FILTER (current_price > high) AS new_highs,
       count(*) FILTER (current_price < low) AS new_lows
FROM (
    SELECT *, max(previous_price) OVER coin AS high, min(previous_price) OVER coin AS low
    FROM gold_top_performers
    WINDOW coin AS (PARTITION BY coin_id ORDER BY snapshot_date)
)
GROUP BY snapshot_date
