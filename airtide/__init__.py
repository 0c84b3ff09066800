"""Weather and air-quality analytics on Spark.

Landed web-service replies are flattened and cleaned on the executors,
upserted into day-partitioned raw tables, staged, aggregated into daily
marts and validated by a suite of data-quality checks. Everything is a
DataFrame or Structured Streaming job.
"""

__version__ = "0.1.0"
