-- uses: gold_top_performers
SELECT snapshot_date, performance_label,
       (row_number() OVER (
           PARTITION BY snapshot_date, performance_label
           ORDER BY if(performance_label = 'gainer', -price_change_pct, price_change_pct),
                    market_cap_rank, coin_id
       ))::INT AS place,
       coin_id, current_price, previous_price, price_change_pct, market_cap_rank
FROM gold_top_performers
WHERE performance_label <> 'neutral' AND price_change_pct IS NOT NULL
QUALIFY place <= 10
