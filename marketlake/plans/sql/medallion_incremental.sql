-- uses: gold_reports over silver_backfill
SELECT * FROM gold_reports
