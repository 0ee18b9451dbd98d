-- uses: typed_quotes
SELECT coin_id, extraction_timestamp::DATE AS quote_date,
       first(current_price ORDER BY extraction_timestamp, ingestion_id) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY extraction_timestamp, ingestion_id) AS close_price,
       last(market_cap ORDER BY extraction_timestamp, ingestion_id) AS close_market_cap,
       count(*) AS quotes
FROM typed_quotes
GROUP BY coin_id, quote_date
