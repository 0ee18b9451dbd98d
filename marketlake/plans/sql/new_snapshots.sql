-- uses: cursor_positions
SELECT * FROM silver_snapshots WHERE ingestion_id > (SELECT gold FROM cursor_positions)
