"""Jobs that read and write the warehouse: individual stages and end-to-end pipelines.

Every stage writes its data before advancing its cursor, and every write is idempotent, so a run
interrupted at any point is completed by the next one.
"""
