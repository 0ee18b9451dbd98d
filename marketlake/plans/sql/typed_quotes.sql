-- uses: checked_rows
SELECT ingestion_id, coin_id, symbol, coin_name, current_price, market_cap, market_cap_rank,
       source_name, extraction_timestamp, created_at
FROM checked_rows
WHERE valid AND fits
