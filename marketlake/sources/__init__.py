"""Readers for input tables and page files, and storage for the warehouse's Parquet tables."""
