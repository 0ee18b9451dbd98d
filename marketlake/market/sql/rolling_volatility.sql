-- uses: log_returns
SELECT coin_id, snapshot_date, daily_return, (count(daily_return) OVER month)::INT AS observations,
       CASE WHEN observations >= 10 THEN stddev_samp(daily_return) OVER month * sqrt(365) END
           AS volatility
FROM silver_snapshots LEFT JOIN log_returns USING (coin_id, snapshot_date)
WINDOW month AS (PARTITION BY coin_id ORDER BY snapshot_date RANGE INTERVAL 29 DAY PRECEDING)
