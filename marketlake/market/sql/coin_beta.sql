-- uses: log_returns
SELECT coin_id, count(*) AS observations,
       CASE WHEN stddev_pop(market) > 1e-14 THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN stddev_pop(market) > 1e-14 THEN regr_intercept(daily_return, market) END AS alpha,
       CASE WHEN least(stddev_pop(market), stddev_pop(daily_return)) > 1e-14
           THEN corr(daily_return, market) END AS correlation
FROM log_returns
JOIN (
    SELECT snapshot_date, sum(daily_return * previous_cap) / sum(previous_cap) AS market
    FROM log_returns
    WHERE previous_cap > 0
    GROUP BY snapshot_date
) USING (snapshot_date)
GROUP BY coin_id
HAVING observations >= 20
