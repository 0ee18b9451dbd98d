WITH versions AS (
    SELECT coin_id, symbol, coin_name, min(snapshot_date) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date)
               - row_number() OVER (PARTITION BY coin_id, symbol, coin_name ORDER BY snapshot_date)
                   AS island
        FROM silver_snapshots
    )
    GROUP BY coin_id, symbol, coin_name, island
)
SELECT coin_id, (row_number() OVER coin)::INT AS version_no, symbol, coin_name, valid_from,
       lead(valid_from) OVER coin AS valid_to, valid_to IS NULL AS is_current, snapshots
FROM versions
WINDOW coin AS (PARTITION BY coin_id ORDER BY valid_from)
