-- uses: checked_rows
SELECT created_at AS batch_ts,
       count(*) AS total_records,
       count(*) FILTER (valid) AS valid_records,
       count(*) FILTER (NOT valid) AS invalid_records,
       (round_even(10000 * valid_records / total_records, 0) / 100)::DECIMAL(5, 2) AS quality_score,
       quality_score >= 95 AS passed,
       max(ingestion_id) AS max_ingestion_id
FROM checked_rows
GROUP BY created_at
