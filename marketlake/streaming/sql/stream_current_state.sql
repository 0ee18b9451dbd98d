-- uses: bronze_rebuild
SELECT coin_id, symbol, coin_name, current_price, market_cap, market_cap_rank, ingestion_id,
       first_value(last_updated) OVER (PARTITION BY coin_id ORDER BY is_stored DESC) AS last_updated,
       updated_at
FROM (
    SELECT *, true AS is_stored FROM bronze_coins
    UNION ALL BY NAME SELECT *, false AS is_stored FROM bronze_rebuild
)
QUALIFY row_number() OVER (
    PARTITION BY coin_id ORDER BY ingestion_id DESC NULLS LAST, is_stored DESC
) = 1
