-- uses: checked_rows
WITH quotes AS (
    SELECT created_at::DATE AS load_date, source_name,
           try_strptime(source_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS stamped,
           CASE WHEN strftime(stamped, '%Y-%m-%dT%H:%M:%S.%gZ') = source_time
               THEN (epoch_us(created_at) - epoch_us(stamped)) / 1e6 END AS age
    FROM checked_rows
    WHERE valid AND fits
)
SELECT load_date, source_name, count(*) AS quotes, count(*) - count(age) AS undated,
       count(*) FILTER (age > 21600) AS stale, count(*) FILTER (age < 0) AS ahead,
       list(age ORDER BY age NULLS LAST)[(count(age) + 1) // 2] AS median_age,
       list(age ORDER BY age NULLS LAST)[(95 * count(age) + 99) // 100] AS p95_age,
       max(age) AS max_age
FROM quotes
GROUP BY load_date, source_name
