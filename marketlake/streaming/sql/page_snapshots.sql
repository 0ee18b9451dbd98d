-- uses: page_elements, payload_verdicts
-- The daily history that the pages alone imply.
SELECT DISTINCT ON (coin_id, snapshot_date)
       coin_id, fetched_at::DATE AS snapshot_date, current_price, market_cap, market_cap_rank
FROM page_elements JOIN payload_verdicts USING (payload)
WHERE valid AND fits
ORDER BY page_id DESC, position DESC
