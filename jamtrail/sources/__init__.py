"""Readers and writers: archive tables, raw JSON files and CSV."""
