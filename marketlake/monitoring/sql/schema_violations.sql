-- uses: checked_rows
SELECT 'bronze' AS target,
       unnest(['coin_id', 'symbol', 'coin_name', 'current_price', 'market_cap', 'market_cap_rank',
               'coin_id']) AS column_name,
       unnest(['bad_text', 'bad_text', 'bad_text', 'overflow', 'overflow', 'overflow',
               'duplicate_key']) AS rule,
       unnest([count(*) - count(coin_id), count(*) - count(symbol), count(*) - count(coin_name),
               count(*) - count(current_price), count(*) - count(market_cap),
               count(*) - count(market_cap_rank),
               count(*) FILTER (fits) - count(DISTINCT (coin_id, created_at)) FILTER (fits)])
           AS violations,
       count(*) AS rows_checked
FROM checked_rows
WHERE valid
UNION ALL
SELECT 'silver',
       unnest(['symbol', 'coin_name', 'current_price', 'market_cap', 'market_cap_rank',
               'ingestion_id']),
       'missing',
       count(*) - unnest([count(symbol), count(coin_name), count(current_price), count(market_cap),
                          count(market_cap_rank), count(ingestion_id)]),
       count(*)
FROM bronze_coins
