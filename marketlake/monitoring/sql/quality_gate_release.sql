-- uses: typed_quotes, batch_quality_metrics
SELECT batch_ts AS released_at, coin_id, max(ingestion_id) AS ingestion_id,
       arg_max(current_price, ingestion_id) AS current_price,
       arg_max(created_at, ingestion_id) AS landed_at,
       count(*) AS quotes, count(*) FILTER (created_at < batch_ts) AS held_quotes
FROM typed_quotes
ASOF JOIN (FROM batch_quality_metrics WHERE passed) ON created_at <= batch_ts
GROUP BY batch_ts, coin_id
