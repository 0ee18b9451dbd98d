"""Market analytics over the daily history."""
