"""Readers and writers of the stored tables, and extractors of feed formats."""
