"""Calendar generation.

The calendar is generated with ``spark.range``, so it is computed on the
executors and never collected; its size is the number of days asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = "2024-01-01"
CALENDAR_DAYS = 1461


def date_spine(spark: SparkSession, start: str, days: int) -> DataFrame:
    """One row per consecutive date from ``start``: column ``date``."""
    return spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"))


def calendar(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar dimension.

    Weeks are ISO weeks (2024-12-30 is week 1 of ``year`` 2024), the
    weekday counts Sunday as 0, names are three-letter English names and
    ``is_holiday`` is always false.
    """
    d = F.col("date")
    dow = (F.dayofweek(d) - 1).cast("int")
    return date_spine(spark, start, days).select(
        d,
        F.lit(False).alias("is_holiday"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        dow.alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        F.monthname(d).alias("month_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )
