"""Text corpus preprocessing for LLMs: filtering, deduplication, tokenization and layout.

Operators read the ``doc_id`` and ``text`` columns. Per-document operators are column expressions,
so they preserve every row, including duplicates and rows with a null id, and cannot cause column
name collisions. Offsets are zero-based and measured in code points; end offsets are exclusive.
"""
