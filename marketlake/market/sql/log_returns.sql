-- The daily log returns that count.
SELECT * FROM (
    SELECT n.coin_id, n.snapshot_date, e.market_cap AS previous_cap,
           CASE WHEN n.current_price > 0 AND e.current_price > 0
               THEN ln(n.current_price / e.current_price) END AS daily_return
    FROM silver_snapshots n
    JOIN silver_snapshots e ON e.coin_id = n.coin_id AND e.snapshot_date = n.snapshot_date - 1
)
WHERE abs(daily_return) <= 1
