-- uses: typed_quotes, silver_backfill
SELECT snapshot_date,
       count(*) FILTER (opened_last) AS cursor_coins,
       sum(opening_cap) FILTER (opened_last) AS cursor_market_cap,
       count(*) AS true_coins, sum(market_cap) AS true_market_cap,
       count(*) FILTER (opening_price <> current_price) AS stale_prices,
       count(DISTINCT created_at) AS summary_writes
FROM (
    SELECT s.*, o.created_at, o.current_price AS opening_price, o.market_cap AS opening_cap,
           o.created_at = max(o.created_at) OVER (PARTITION BY snapshot_date) AS opened_last
    FROM silver_backfill s JOIN typed_quotes o USING (ingestion_id)
)
GROUP BY snapshot_date
