"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a table store and returns a writer for the caller to set a
trigger on and start. Checkpoints are kept in the store and micro-batch writes are idempotent, so a
restart neither loses nor duplicates data. No job uses a watermark, so late rows are still processed.
"""
