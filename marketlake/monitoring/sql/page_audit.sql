WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
           CASE
               WHEN http_status IS NULL THEN 'no_response'
               WHEN http_status >= 400 THEN 'http_error'
               WHEN document IS NULL THEN 'malformed'
               WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
               WHEN json_array_length(document) = 0 THEN 'empty'
               ELSE 'ok'
           END AS outcome,
           CASE WHEN outcome = 'ok' THEN json_type(document, '$[*]') END AS kinds
    FROM api_pages
)
SELECT page_id, outcome, len(kinds)::INT AS records,
       len([kind FOR kind IN kinds IF kind = 'OBJECT'])::INT AS object_records,
       records < per_page AS short_page,
       (SELECT min(o.page_id) FROM pages o
        WHERE o.outcome = 'ok' AND p.outcome = 'ok' AND o.body = p.body AND o.page_id < p.page_id)
           AS repeat_of
FROM pages p
