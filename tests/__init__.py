"""Tests for the marketlake package."""
