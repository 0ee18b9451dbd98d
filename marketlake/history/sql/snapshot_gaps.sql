WITH holes AS (
    SELECT coin_id, lag(snapshot_date) OVER coin + 1 AS gap_start, snapshot_date - 1 AS gap_end,
           lag(current_price) OVER coin AS price_before, current_price AS price_after
    FROM silver_snapshots
    WINDOW coin AS (PARTITION BY coin_id ORDER BY snapshot_date)
    QUALIFY gap_start <= gap_end
)
SELECT coin_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS missing_days,
       missing_days - (SELECT count(DISTINCT snapshot_date)::INT FROM silver_snapshots
                       WHERE snapshot_date BETWEEN gap_start AND gap_end) AS feed_outage_days,
       price_before, price_after
FROM holes
