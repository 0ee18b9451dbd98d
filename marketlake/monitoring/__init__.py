"""Monitoring checks for the feed, the storage layers and pipeline runs."""
