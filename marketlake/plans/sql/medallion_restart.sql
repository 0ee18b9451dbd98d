-- uses: checked_rows, gold_market_summary over silver_backfill
SELECT created_at::DATE AS load_date,
       count(*) AS landed,
       count(*) FILTER (valid) AS staged,
       count(*) FILTER (NOT valid) AS quarantined,
       count(DISTINCT created_at) AS metric_rows,
       coalesce(any_value(total_coins), 0) AS snapshots,
       snapshots AS dominance_rows,
       any_value(total_market_cap) AS total_market_cap
FROM checked_rows LEFT JOIN gold_market_summary ON snapshot_date = created_at::DATE
GROUP BY load_date
