-- uses: gold_reports, new_snapshots
SELECT * FROM gold_reports SEMI JOIN new_snapshots USING (snapshot_date)
