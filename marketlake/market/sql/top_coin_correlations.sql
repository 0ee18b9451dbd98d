-- uses: log_returns
SELECT l.coin_id AS leader_coin_id, o.coin_id, count(*) AS observations,
       CASE WHEN least(stddev_pop(l.daily_return), stddev_pop(o.daily_return)) > 1e-14
           THEN corr(l.daily_return, o.daily_return) END AS correlation
FROM log_returns l
JOIN log_returns o ON o.snapshot_date = l.snapshot_date AND o.coin_id <> l.coin_id
WHERE l.coin_id IN (
    SELECT coin_id FROM silver_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM silver_snapshots)
    ORDER BY market_cap DESC, coin_id
    LIMIT 20
)
GROUP BY l.coin_id, o.coin_id
HAVING observations >= 20
