-- uses: typed_quotes
SELECT ingestion_id, coin_id, lag(ingestion_id) OVER coin AS previous_ingestion_id,
       lag(current_price) OVER coin AS previous_price, current_price,
       100 * ((current_price - previous_price) / previous_price) AS change_pct,
       if(current_price > previous_price, 'gainer', 'loser') AS performance_label
FROM typed_quotes
WINDOW coin AS (PARTITION BY coin_id ORDER BY ingestion_id)
QUALIFY previous_price > 0 AND 5 * abs(current_price - previous_price) >= previous_price
