SELECT stage_name,
       coalesce(c.last_ingestion_id, 0) AS last_ingestion_id,
       count(ingestion_id) AS pending_rows,
       coalesce(max(ingestion_id), c.last_ingestion_id, 0) AS next_cursor,
       pending_rows > 0 AS will_run
FROM (VALUES ('quality_check'), ('bronze_upsert'), ('silver_upsert'), ('gold_upsert')) s(stage_name)
LEFT JOIN stage_cursors c USING (stage_name)
LEFT JOIN (
    SELECT 'quality_check' AS reader, ingestion_id FROM landing_quotes
    UNION ALL SELECT 'bronze_upsert', ingestion_id FROM staging_quotes
    UNION ALL SELECT 'silver_upsert', ingestion_id FROM bronze_coins
    UNION ALL SELECT 'gold_upsert', ingestion_id FROM silver_snapshots
) ON reader = stage_name AND ingestion_id > coalesce(c.last_ingestion_id, 0)
GROUP BY stage_name, c.last_ingestion_id
