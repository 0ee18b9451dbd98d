WITH shares AS (
    SELECT *,
           try_cast(sum(market_cap) OVER (PARTITION BY snapshot_date) AS DECIMAL(30, 2)) AS total,
           (market_cap * 100)::HUGEINT AS part,
           nullif((total * 100)::HUGEINT, 0) AS whole,
           sign(part) * sign(whole) * ((2000000 * abs(part) + abs(whole)) // (2 * abs(whole)))
               AS places
    FROM silver_snapshots
)
SELECT snapshot_date, coin_id, symbol, coin_name, market_cap, total AS total_market_cap,
       try_cast(try_cast(places AS DECIMAL(30, 0)) * 0.0001 AS DECIMAL(10, 4)) AS dominance_pct,
       market_cap_rank,
       if(market_cap_rank <= 10, 'large', if(market_cap_rank <= 50, 'mid', 'small'))
           AS market_cap_tier
FROM shares
