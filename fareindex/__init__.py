"""fareindex: a PySpark library for airfare price indices.

Raw fare observations (batch files or a stream) are mapped from feed formats,
flagged for duplicates and outliers without deleting rows, turned into route,
booking-window and national indices against a base period, scanned for
anomalous prices, forecast, and summarised for reporting.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans it and the same definition serves batch jobs and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
