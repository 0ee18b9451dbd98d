-- uses: gold_reports over history_after_retraction
WITH fates AS (
    SELECT created_at::DATE AS snapshot_date, coin_id,
           CASE WHEN bool_and(passed) THEN 'kept' WHEN bool_or(passed) THEN 'repaired'
                ELSE 'removed' END AS outcome
    FROM typed_quotes JOIN batch_quality_metrics ON created_at = batch_ts
    GROUP BY snapshot_date, coin_id
)
SELECT snapshot_date, coin_id, outcome, current_price, ingestion_id, previous_price,
       performance_label, dominance_pct,
       max(total_coins) OVER (PARTITION BY snapshot_date) AS total_coins,
       max(total_market_cap) OVER (PARTITION BY snapshot_date) AS total_market_cap,
       max(last_ingestion_id) OVER (PARTITION BY coin_id) AS bronze_ingestion_id
FROM fates
LEFT JOIN history_after_retraction USING (snapshot_date, coin_id)
LEFT JOIN gold_reports USING (snapshot_date, coin_id)
