-- uses: checked_rows
SELECT ingestion_id, valid, errors,
       CASE WHEN NOT valid THEN array_to_string(errors, ' | ') END AS rejection_reason
FROM checked_rows
