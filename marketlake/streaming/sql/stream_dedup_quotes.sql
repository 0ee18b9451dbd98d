-- uses: checked_rows
SELECT DISTINCT coin_id, extraction_timestamp, source_time, current_price, market_cap, market_cap_rank
FROM checked_rows
WHERE valid AND fits
