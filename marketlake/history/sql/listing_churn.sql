-- uses: previous_dates
WITH sightings AS (
    SELECT snapshot_date, lag(snapshot_date) OVER coin AS seen_before,
           lead(snapshot_date) OVER coin AS seen_next
    FROM silver_snapshots
    WINDOW coin AS (PARTITION BY coin_id ORDER BY snapshot_date)
)
SELECT snapshot_date, count(*) AS coins,
       count(*) FILTER (seen_before IS NULL) AS new_coins,
       count(*) FILTER (seen_before = previous_date) AS stayed,
       coins - new_coins - stayed AS returned,
       (SELECT count(*) FROM sightings p WHERE p.snapshot_date = d.previous_date
           AND p.seen_next IS DISTINCT FROM d.snapshot_date) AS dropped,
       (SELECT count(*) FROM sightings p WHERE p.snapshot_date = d.previous_date
           AND p.seen_next IS NULL) AS dropped_for_good
FROM previous_dates d JOIN sightings USING (snapshot_date)
GROUP BY d.snapshot_date, previous_date
