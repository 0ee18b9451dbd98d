-- uses: previous_dates
SELECT d.snapshot_date, count(e.coin_id) AS members,
       coalesce(sum(n.current_price / e.current_price * e.market_cap) / sum(e.market_cap), 1)
           AS growth,
       1000 * product(growth) OVER (ORDER BY d.snapshot_date) AS index_level
FROM previous_dates d
JOIN silver_snapshots n ON n.snapshot_date = d.snapshot_date
LEFT JOIN silver_snapshots e
  ON e.coin_id = n.coin_id AND e.snapshot_date = d.previous_date
 AND e.current_price > 0 AND e.market_cap > 0
 AND n.current_price BETWEEN e.current_price * 0.2 AND e.current_price * 5
GROUP BY d.snapshot_date
