-- uses: gold_top_performers
SELECT coin_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, performance_label,
       count(*)::INT AS snapshots, arg_min(previous_price, snapshot_date) AS price_before,
       arg_max(current_price, snapshot_date) AS end_price, end_date = max(last_date) AS ongoing
FROM (
    SELECT *, max(snapshot_date) OVER (PARTITION BY coin_id) AS last_date,
           row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date)
           - row_number() OVER (PARTITION BY coin_id, performance_label ORDER BY snapshot_date)
               AS island
    FROM gold_top_performers
)
WHERE performance_label <> 'neutral'
GROUP BY coin_id, performance_label, island
HAVING snapshots >= 3
