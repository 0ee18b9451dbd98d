WITH surrounded AS (
    SELECT s.coin_id, s.snapshot_date, s.current_price, count(*)::INT AS neighbours,
           list(n.current_price ORDER BY n.current_price) AS prices,
           (prices[(neighbours + 1) // 2] + prices[neighbours // 2 + 1]) * 0.5 AS middle
    FROM silver_snapshots s
    JOIN silver_snapshots n
      ON n.coin_id = s.coin_id AND abs(n.snapshot_date - s.snapshot_date) BETWEEN 1 AND 3
    GROUP BY s.coin_id, s.snapshot_date, s.current_price
)
SELECT coin_id, snapshot_date, current_price, middle::DOUBLE AS median_price, neighbours,
       if(current_price > middle, 'up', 'down') AS direction
FROM surrounded
WHERE neighbours >= 3 AND middle > 0 AND (current_price >= 5 * middle OR 5 * current_price <= middle)
