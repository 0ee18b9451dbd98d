"""Approximate queries with documented error bounds, at a fraction of the cost of exact ones."""
