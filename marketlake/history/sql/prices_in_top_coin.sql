-- uses: typed_quotes
SELECT DISTINCT ON (q.ingestion_id)
       q.ingestion_id, q.coin_id, q.current_price,
       b.ingestion_id AS base_ingestion_id, b.current_price AS base_price,
       q.current_price / b.current_price AS relative_price
FROM typed_quotes q
LEFT JOIN (FROM typed_quotes WHERE market_cap_rank = 1 AND current_price > 0) b
  ON b.extraction_timestamp BETWEEN q.extraction_timestamp - INTERVAL 24 HOUR
                                AND q.extraction_timestamp
ORDER BY b.extraction_timestamp DESC, b.ingestion_id DESC
