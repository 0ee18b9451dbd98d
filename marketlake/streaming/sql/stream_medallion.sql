-- uses: gold_market_summary over page_snapshots
SELECT * FROM gold_market_summary
