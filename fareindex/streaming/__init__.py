"""Structured Streaming versions of ingest, dedup, daily fares, clean + index and rolling z alerts.

Each job reads observation files as a stream with the declared schema, keeps
its progress in a checkpoint folder, and writes sinks whose batches can be
replayed without doubling rows, so a stopped job restarts where it left off.
"""
