-- uses: gold_upsert over history_after_run
SELECT * FROM gold_upsert
