-- The elements of the usable pages.
SELECT page_id, source_name, fetched_at,
       (generate_subscripts(elements, 1) - 1)::INT AS position,
       coalesce(unnest(elements)::VARCHAR, 'null') AS payload
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
    FROM api_pages
    WHERE http_status < 400
)
