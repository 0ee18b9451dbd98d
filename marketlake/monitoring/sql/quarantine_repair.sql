-- uses: checked_rows
SELECT ingestion_id, coin_id, symbol, coin_name, current_price, market_cap, market_cap_rank,
       failed_fields AS repaired_fields
FROM checked_rows
WHERE NOT valid AND fits
  AND len(errors) = len([
      place FOR place IN [4, 5, 6]
      IF kinds[place] = 'VARCHAR' AND try_cast(texts[place] AS DOUBLE) > 0
         AND regexp_full_match(texts[place], '(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  ])
