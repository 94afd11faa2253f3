"""vaultline: change-log warehousing on Apache Spark.

Turns append-only change logs into typed slowly-changing-dimension
history, point-in-time joins, milestone facts, a calendar, snapshots and
data-quality reports, as DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
