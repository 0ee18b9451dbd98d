SELECT coin_id, period_kind, date_trunc(period_kind, snapshot_date)::DATE AS period_start,
       count(*) AS snapshots, arg_max(current_price, snapshot_date) AS close_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       lag(close_price) OVER (PARTITION BY coin_id, period_kind ORDER BY period_start)
           AS previous_close,
       100 * ((close_price - previous_close) / nullif(previous_close, 0)) AS return_pct
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM silver_snapshots)
GROUP BY coin_id, period_kind, period_start
