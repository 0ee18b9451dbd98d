"""Row-level column expressions for timestamps, decimals, JSON, text and prices."""
