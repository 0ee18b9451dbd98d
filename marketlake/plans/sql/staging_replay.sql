-- uses: checked_rows
SELECT ingestion_id, payload, created_at, false AS inserted FROM staging_quotes
UNION ALL
SELECT ingestion_id, payload, TIMESTAMP '2025-04-25', true
FROM checked_rows ANTI JOIN staging_quotes USING (ingestion_id)
WHERE valid
