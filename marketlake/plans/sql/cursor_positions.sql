-- The four cursors in one row.
SELECT coalesce(max(last_ingestion_id) FILTER (stage_name = 'quality_check'), 0) AS quality,
       coalesce(max(last_ingestion_id) FILTER (stage_name = 'bronze_upsert'), 0) AS bronze,
       coalesce(max(last_ingestion_id) FILTER (stage_name = 'silver_upsert'), 0) AS silver,
       coalesce(max(last_ingestion_id) FILTER (stage_name = 'gold_upsert'), 0) AS gold
FROM stage_cursors
