WITH priced AS (
    SELECT coin_id, snapshot_date, current_price,
           max(current_price) OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS peak
    FROM silver_snapshots
    WHERE current_price > 0
),
troughs AS (
    SELECT DISTINCT ON (coin_id) *
    FROM priced
    WHERE current_price < peak
    ORDER BY (current_price * 100000000)::HUGEINT * 1000000000000000000
                 // (peak * 100000000)::HUGEINT,
             snapshot_date
)
SELECT coin_id, coalesce(1 - current_price / peak, 0) AS max_drawdown,
       (SELECT min(snapshot_date) FROM priced p
        WHERE p.coin_id = t.coin_id AND p.current_price = t.peak) AS peak_date,
       peak AS peak_price, snapshot_date AS trough_date, current_price AS trough_price,
       (SELECT min(snapshot_date) FROM priced p
        WHERE p.coin_id = t.coin_id AND p.current_price >= t.peak
          AND p.snapshot_date > t.snapshot_date) AS recovery_date
FROM (SELECT DISTINCT coin_id FROM priced) LEFT JOIN troughs t USING (coin_id)
