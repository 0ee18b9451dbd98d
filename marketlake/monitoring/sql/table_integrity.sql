WITH counts AS (
    SELECT 'landing_quotes' AS table_name, count(*) AS rows_checked,
           count(*) - count(COLUMNS(['ingestion_id', 'extraction_timestamp', 'created_at']))
               AS '\0 missing',
           count(*) FILTER (length(source_name) > 100) AS "source_name bad_text",
           count(*) - count(DISTINCT [ingestion_id]) AS "ingestion_id duplicate_key"
    FROM landing_quotes
    UNION ALL BY NAME
    SELECT 'staging_quotes' AS table_name, count(*) AS rows_checked,
           count(*) - count(COLUMNS(['ingestion_id', 'payload', 'created_at'])) AS '\0 missing',
           count(*) - count(DISTINCT [ingestion_id]) AS "ingestion_id duplicate_key"
    FROM staging_quotes
    UNION ALL BY NAME
    SELECT 'bronze_coins' AS table_name, count(*) AS rows_checked,
           count(*) - count(coin_id) AS "coin_id missing",
           count(*) FILTER (length(coin_id) > 100) AS "coin_id bad_text",
           count(*) FILTER (length(symbol) > 50) AS "symbol bad_text",
           count(*) FILTER (length(coin_name) > 200) AS "coin_name bad_text",
           count(*) - count(DISTINCT [coin_id]) AS "coin_id duplicate_key"
    FROM bronze_coins
    UNION ALL BY NAME
    SELECT 'silver_snapshots' AS table_name, count(*) AS rows_checked,
           count(*) - count(COLUMNS([
               'coin_id', 'snapshot_date', 'symbol', 'coin_name', 'current_price', 'market_cap',
               'market_cap_rank', 'processed_at', 'ingestion_id'
           ])) AS '\0 missing',
           count(*) FILTER (length(coin_id) > 100) AS "coin_id bad_text",
           count(*) FILTER (length(symbol) > 50) AS "symbol bad_text",
           count(*) FILTER (length(coin_name) > 200) AS "coin_name bad_text",
           count(*) - count(DISTINCT (coin_id, snapshot_date))
               AS "coin_id,snapshot_date duplicate_key"
    FROM silver_snapshots
)
SELECT table_name, split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS rule,
       violations, rows_checked
FROM counts UNPIVOT (violations FOR label IN (COLUMNS(* EXCLUDE (table_name, rows_checked))))
