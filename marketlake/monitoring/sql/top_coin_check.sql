SELECT snapshot_date,
       count(*) FILTER (market_cap_rank = 1) AS rank_one_rows,
       first(coin_id ORDER BY market_cap DESC, coin_id) FILTER (market_cap_rank = 1) AS top_coin_id,
       first(coin_id ORDER BY market_cap DESC, coin_id) AS largest_coin_id,
       CASE WHEN rank_one_rows = 0 THEN 'missing'
            WHEN rank_one_rows > 1 THEN 'shared'
            WHEN top_coin_id <> largest_coin_id THEN 'not_largest'
            ELSE 'ok' END AS verdict
FROM silver_snapshots
GROUP BY snapshot_date
