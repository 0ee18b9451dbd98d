WITH sums AS (
    SELECT coin_id, snapshot_date,
           sum(current_price) OVER week AS sum_7, count(*) OVER week AS n_7,
           sum(current_price) OVER month AS sum_30, count(*) OVER month AS n_30,
           sign(sum_7 * n_30 - sum_30 * n_7)::INT AS trend
    FROM silver_snapshots
    WINDOW week AS (PARTITION BY coin_id ORDER BY snapshot_date RANGE INTERVAL 6 DAY PRECEDING),
           month AS (PARTITION BY coin_id ORDER BY snapshot_date RANGE INTERVAL 29 DAY PRECEDING)
)
SELECT coin_id, snapshot_date, sum_7 / n_7 AS mean_7, sum_30 / n_30 AS mean_30, trend,
       CASE trend - lag(nullif(trend, 0) IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY snapshot_date)
           WHEN 2 THEN 'up' WHEN -2 THEN 'down' END AS crossover
FROM sums
