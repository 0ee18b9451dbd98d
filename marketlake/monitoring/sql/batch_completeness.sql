WITH loads AS (
    SELECT source_name, time_bucket(INTERVAL 6 HOUR, created_at) AS slot, count(*) AS n
    FROM landing_quotes
    GROUP BY source_name, slot
),
schedule AS (
    SELECT source_name, median(n) AS usual_rows,
           unnest(generate_series(min(slot), (SELECT max(slot) FROM loads), INTERVAL 6 HOUR))
               AS slot_start
    FROM loads
    GROUP BY source_name
)
SELECT s.source_name, slot_start, coalesce(n, 0) AS landed, usual_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN 2 * n < usual_rows THEN 'thin' ELSE 'ok' END AS verdict
FROM schedule s
LEFT JOIN loads l ON l.source_name IS NOT DISTINCT FROM s.source_name AND slot = slot_start
