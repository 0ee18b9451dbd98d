-- uses: typed_quotes
WITH offers AS (
    SELECT DISTINCT ON (coin_id, slot_start, source_name)
           *, time_bucket(INTERVAL 6 HOUR, extraction_timestamp) AS slot_start
    FROM typed_quotes
    WHERE source_name IS NOT NULL
    ORDER BY extraction_timestamp, ingestion_id
)
SELECT coin_id, slot_start, count(*) AS sources,
       first(source_name ORDER BY current_price, source_name) AS low_source,
       min(current_price) AS low_price,
       last(source_name ORDER BY current_price, source_name) AS high_source,
       max(current_price) AS high_price,
       100 * ((high_price - low_price) / nullif(low_price, 0)) AS spread_pct
FROM offers
GROUP BY coin_id, slot_start
HAVING high_price > low_price AND high_price >= low_price * 1.02
