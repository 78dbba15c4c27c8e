"""Incremental versions of the feed and document jobs."""
