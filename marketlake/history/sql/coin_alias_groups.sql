WITH RECURSIVE bearers AS (
    SELECT DISTINCT coin_id,
           nullif(translate(trim(coin_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS name_key
    FROM silver_snapshots
),
reach(coin_id, other) AS (
    SELECT coin_id, coin_id FROM bearers
    UNION
    SELECT r.coin_id, b.coin_id
    FROM reach r JOIN bearers a ON a.coin_id = r.other JOIN bearers b ON b.name_key = a.name_key
)
SELECT r.coin_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT name_key) AS group_names
FROM reach r JOIN bearers b ON b.coin_id = r.other
GROUP BY r.coin_id
