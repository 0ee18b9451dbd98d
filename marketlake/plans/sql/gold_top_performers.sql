WITH moves AS (
    SELECT *,
           lag(current_price) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS previous_price,
           ((current_price - previous_price) * 100000000)::HUGEINT AS rise,
           nullif((previous_price * 100000000)::HUGEINT, 0) AS base,
           sign(rise) * sign(base) * ((2000000 * abs(rise) + abs(base)) // (2 * abs(base))) AS places
    FROM silver_snapshots
)
SELECT snapshot_date, coin_id, symbol, coin_name, current_price, previous_price,
       try_cast(current_price - previous_price AS DECIMAL(20, 8)) AS price_change,
       try_cast(places::DECIMAL(30, 0) * 0.0001 AS DECIMAL(10, 4)) AS price_change_pct,
       market_cap_rank,
       CASE sign(rise) WHEN 1 THEN 'gainer' WHEN -1 THEN 'loser' ELSE 'neutral' END
           AS performance_label
FROM moves
