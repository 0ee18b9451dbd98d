SELECT coin_id, symbol_key, count(*) OVER ticker AS coins,
       first_value(coin_id) OVER (ticker ORDER BY market_cap DESC NULLS LAST, coin_id)
           AS leader_coin_id,
       market_cap / nullif(sum(market_cap) OVER ticker, 0) AS cap_share
FROM (
    SELECT *,
           translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS symbol_key
    FROM bronze_coins
)
WHERE symbol_key <> ''
WINDOW ticker AS (PARTITION BY symbol_key)
QUALIFY coins > 1
