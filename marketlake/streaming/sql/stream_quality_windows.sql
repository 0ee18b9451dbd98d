-- uses: checked_rows
SELECT time_bucket(INTERVAL 6 HOUR, extraction_timestamp) - to_hours(back) AS window_start,
       source_name, count(*) AS total_records, count(*) FILTER (NOT valid) AS invalid_records,
       (round_even(10000 * count(*) FILTER (valid) / count(*), 0) / 100)::DECIMAL(5, 2)
           AS quality_score,
       quality_score < 95 AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM checked_rows)
GROUP BY window_start, source_name
