-- uses: checked_rows, cursor_positions
SELECT count(*) AS total_records,
       count(*) FILTER (valid) AS valid_records,
       count(*) FILTER (NOT valid) AS invalid_records,
       (round_even(10000 * valid_records / total_records, 0) / 100)::DECIMAL(5, 2) AS quality_score,
       quality_score >= 95 AS passed,
       count(*) FILTER (valid AND s.ingestion_id IS NULL) AS newly_staged,
       newly_staged + (SELECT count(*) FROM staging_quotes) AS staging_rows,
       max(j.ingestion_id) AS new_cursor
FROM checked_rows j
LEFT JOIN staging_quotes s ON s.ingestion_id = j.ingestion_id
WHERE j.ingestion_id > (SELECT quality FROM cursor_positions)
HAVING count(*) > 0
