-- uses: page_elements
-- The verdict and the typed columns of every distinct payload text. DuckDB reads JSON numbers as
-- doubles, so their written digits come from a copy of the payload with the numbers in quotes.
WITH payloads AS (
    SELECT payload, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM (
        SELECT payload FROM landing_quotes
        UNION SELECT payload FROM staging_quotes
        UNION SELECT payload FROM page_elements
    )
),
members AS (
    SELECT payload, key, place, json_type(document, '$.' || key) AS kind,
           json_extract_string(quoted, '$.' || key) AS text
    FROM (
        SELECT *,
               regexp_replace(document, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g')
                   AS quoted,
               unnest(['id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank',
                       'last_updated']) AS key,
               unnest(range(1, 8)) AS place
        FROM payloads
    )
),
checked AS (
    SELECT *,
           coalesce(kind IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS is_number,
           CASE WHEN kind NOT IN ('ARRAY', 'OBJECT') THEN text END AS scalar,
           CASE
               WHEN place <= 3 AND (
                   text IS NULL OR text = ''
                   OR (kind <> 'VARCHAR' AND text IN ('false', '[]', '{}'))
                   OR (is_number AND try_cast(text AS DOUBLE) = 0)
               ) THEN if(key = 'id', 'coin_id', key) || ' is null or empty'
               WHEN place IN (4, 5, 6) AND NOT (is_number AND try_cast(text AS DOUBLE) > 0)
                   THEN 'invalid ' || key || ': ' || coalesce(text, 'None')
           END AS error
    FROM members
),
folded AS (
    SELECT payload,
           coalesce(list(error ORDER BY place) FILTER (error IS NOT NULL), []) AS errors,
           coalesce(list(key ORDER BY place) FILTER (error IS NOT NULL), []) AS failed_fields,
           list(scalar ORDER BY place) AS texts,
           list(kind ORDER BY place) AS kinds
    FROM checked
    GROUP BY payload
)
SELECT *,
       len(errors) = 0 AS valid,
       CASE WHEN length(texts[1]) <= 100 THEN texts[1] END AS coin_id,
       CASE WHEN length(texts[2]) <= 50 THEN texts[2] END AS symbol,
       CASE WHEN length(texts[3]) <= 200 THEN texts[3] END AS coin_name,
       try_cast(texts[4] AS DECIMAL(20, 8)) AS current_price,
       try_cast(texts[5] AS DECIMAL(30, 2)) AS market_cap,
       try_cast(try_cast(texts[6] AS DECIMAL(20, 0)) AS INT) AS market_cap_rank,
       coin_id || symbol || coin_name || current_price || market_cap || market_cap_rank IS NOT NULL
           AS fits,
       CASE WHEN kinds[7] = 'VARCHAR' THEN texts[7] END AS source_time
FROM folded
