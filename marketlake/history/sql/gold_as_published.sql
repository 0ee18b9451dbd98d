-- uses: typed_quotes, gold_reports over silver_backfill
WITH openings AS (
    SELECT snapshot_date, s.coin_id, price_change_pct, dominance_pct,
           ((o.current_price - previous_price) * 100000000)::HUGEINT AS rise,
           nullif((previous_price * 100000000)::HUGEINT, 0) AS base,
           (o.market_cap * 100)::HUGEINT AS part,
           try_cast(sum(o.market_cap) OVER (PARTITION BY o.created_at) AS DECIMAL(30, 2)) AS total,
           nullif((total * 100)::HUGEINT, 0) AS whole
    FROM silver_backfill s
    JOIN gold_reports USING (snapshot_date, coin_id)
    JOIN typed_quotes o USING (ingestion_id)
)
SELECT snapshot_date, coin_id,
       try_cast((sign(rise) * ((2000000 * abs(rise) + base) // (2 * base)))::DECIMAL(30, 0) * 0.0001
           AS DECIMAL(10, 4)) AS published_change_pct,
       price_change_pct,
       (((2000000 * part + whole) // (2 * whole))::DECIMAL(30, 0) * 0.0001)::DECIMAL(10, 4)
           AS published_dominance_pct,
       dominance_pct
FROM openings
