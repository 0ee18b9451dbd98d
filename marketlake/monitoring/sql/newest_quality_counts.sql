(
    SELECT total_records, valid_records, invalid_records
    FROM quality_log
    ORDER BY execution_timestamp DESC, metric_id DESC
    LIMIT 1
)
UNION ALL
SELECT 0, 0, 0 WHERE NOT EXISTS (FROM quality_log)
