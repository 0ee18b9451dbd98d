-- Decimals are divided as whole numbers of last places, because DuckDB would use doubles.
WITH days AS (
    SELECT snapshot_date, count(*) AS total_coins, sum(market_cap) AS caps,
           sum((current_price * 100000000)::HUGEINT) AS units,
           max(current_price) AS highest_price, min(current_price) AS lowest_price
    FROM silver_snapshots
    GROUP BY snapshot_date
),
top_coins AS (
    SELECT DISTINCT ON (snapshot_date) snapshot_date, coin_id, market_cap
    FROM silver_snapshots
    WHERE market_cap_rank = 1
    ORDER BY market_cap DESC, coin_id
)
SELECT snapshot_date, total_coins, try_cast(caps AS DECIMAL(30, 2)) AS total_market_cap,
       ((sign(units) * ((2 * abs(units) + total_coins) // (2 * total_coins)))::DECIMAL(20, 0)
           * 0.00000001)::DECIMAL(20, 8) AS avg_price,
       highest_price, lowest_price, coin_id AS top_coin_id, market_cap AS top_coin_market_cap
FROM days LEFT JOIN top_coins USING (snapshot_date)
