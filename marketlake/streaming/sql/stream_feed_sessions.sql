-- uses: typed_quotes
WITH pauses AS (
    SELECT *, extraction_timestamp - lag(extraction_timestamp) OVER coin > INTERVAL 9 HOUR AS paused
    FROM typed_quotes
    WINDOW coin AS (PARTITION BY coin_id ORDER BY extraction_timestamp)
)
SELECT coin_id, min(extraction_timestamp) AS first_seen, max(extraction_timestamp) AS last_seen,
       count(*) AS quotes, min(current_price) AS low_price, max(current_price) AS high_price
FROM (
    SELECT *,
           count(*) FILTER (paused) OVER (PARTITION BY coin_id ORDER BY extraction_timestamp) AS session
    FROM pauses
)
GROUP BY coin_id, session
