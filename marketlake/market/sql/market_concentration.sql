WITH ranked AS (
    SELECT snapshot_date, count(*) OVER day AS n, sum(market_cap) OVER day AS total,
           market_cap / total AS share,
           row_number() OVER (day ORDER BY market_cap DESC, coin_id) AS place,
           sum(market_cap) OVER (day ORDER BY market_cap DESC, coin_id) AS covered
    FROM silver_snapshots
    WHERE market_cap > 0
    WINDOW day AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, count(*) AS coins, sum(share * share) AS hhi,
       sum(share) FILTER (place <= 10) AS top_ten_share,
       min(place) FILTER (covered * 10 >= total * 9) AS coins_for_90,
       sum((2 * (n + 1 - place) - n - 1) * share / n) AS gini
FROM ranked
GROUP BY snapshot_date
