-- uses: typed_quotes
WITH booked AS (
    SELECT DISTINCT ON (coin_id, snapshot_date) *, created_at::DATE AS snapshot_date
    FROM typed_quotes
    ORDER BY ingestion_id DESC
),
restated AS (
    SELECT DISTINCT ON (coin_id, snapshot_date) *, extraction_timestamp::DATE AS snapshot_date
    FROM typed_quotes
    ORDER BY extraction_timestamp DESC, ingestion_id DESC
)
SELECT coin_id, snapshot_date,
       CASE WHEN b.ingestion_id IS NULL THEN 'added'
            WHEN r.ingestion_id IS NULL THEN 'removed'
            ELSE 'replaced' END AS change_kind,
       b.ingestion_id AS booked_ingestion_id, b.current_price AS booked_price,
       r.ingestion_id AS restated_ingestion_id, r.current_price AS restated_price
FROM booked b FULL JOIN restated r USING (coin_id, snapshot_date)
WHERE b.ingestion_id IS DISTINCT FROM r.ingestion_id
