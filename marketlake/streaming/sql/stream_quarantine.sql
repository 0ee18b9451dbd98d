-- uses: checked_rows
SELECT ingestion_id, payload AS source_payload, array_to_string(errors, ' | ') AS rejection_reason,
       len(errors)::INT AS error_count, created_at AS rejected_at
FROM checked_rows
WHERE NOT valid
