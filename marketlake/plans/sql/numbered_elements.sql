-- uses: page_elements
-- The page elements with the ids that landing them assigns.
SELECT (SELECT coalesce(max(ingestion_id), 0) FROM landing_quotes)
           + row_number() OVER (ORDER BY page_id, position) AS ingestion_id,
       *
FROM page_elements
