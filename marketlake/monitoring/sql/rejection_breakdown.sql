-- uses: checked_rows
SELECT load_date, source_name, failed_field, count(*) AS failures,
       count(*) FILTER (len(errors) = 1) AS sole_failures, landed, failures / landed AS failure_rate
FROM (
    SELECT created_at::DATE AS load_date, source_name, errors, unnest(failed_fields) AS failed_field,
           count(*) OVER (PARTITION BY created_at::DATE, source_name) AS landed
    FROM checked_rows
)
GROUP BY load_date, source_name, failed_field, landed
