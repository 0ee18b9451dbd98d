SELECT d.coin_id, day AS snapshot_date, current_price, market_cap, market_cap_rank,
       s.snapshot_date AS source_date, (day - s.snapshot_date)::INT AS days_stale
FROM (
    SELECT coin_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS day
    FROM silver_snapshots
    GROUP BY coin_id
) d
ASOF JOIN silver_snapshots s ON s.coin_id = d.coin_id AND day >= s.snapshot_date
