"""Tests for the corpus operators, using reference implementations or held-out metrics."""
