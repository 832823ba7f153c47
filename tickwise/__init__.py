"""tickwise: stock-tick analytics on Apache Spark.

Decodes trade and quote messages, computes sliding-window price metrics
(VWAP, average, low, high, volume, trade count), stages and rolls them up
into hourly performance per symbol, flags price anomalies, serves
latest-trade and top-k reads, and runs data-quality checks.  Every operator
is a ``DataFrame -> DataFrame`` function built from Spark's built-in column
expressions, so the same code serves batch tables and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
