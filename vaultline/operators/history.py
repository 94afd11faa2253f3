"""Slowly changing dimension (type 2) history over append-only change logs.

A change log holds one full row image per change. History gives each row
a validity interval ``[row_valid_from, row_valid_to)``: a version starts at
its update time and ends when the next version of the same key starts.
The last version has an open (NULL) end and is the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.columns import col
from vaultline.operators.ordered import Asc, ordered_scan


def with_validity(
    df: DataFrame,
    key: str,
    order: list[Asc],
    time_col: str = "updated_at",
    *,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Add ``row_valid_from``, ``row_valid_to`` and ``row_is_active``.

    ``order`` is the total order of versions within a key; its first term
    must be ``time_col`` ascending with NULLs last. Tied versions get the
    empty interval ``[t, t)`` except the last of them. A version with a NULL
    time comes last, which leaves the version before it open as well.
    Unchanged consecutive versions are kept.
    """
    scanned = ordered_scan(df, key, order, time_col, carry=[time_col], next_row=True, hot_key_rows=hot_key_rows)
    end = F.col("_next")[time_col]
    return (
        scanned.withColumn("row_valid_from", F.col(time_col))
        .withColumn("row_valid_to", end)
        .withColumn("row_is_active", F.when(end.isNull(), F.lit(1)).otherwise(F.lit(0)))
        .drop("_next")
    )


def with_previous(
    df: DataFrame,
    key: str,
    order: list[Asc],
    time_col: str,
    column: str,
    alias: str | None = None,
    *,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Add the value of ``column`` in the preceding version of the same key."""
    scanned = ordered_scan(df, key, order, time_col, carry=[column], prev_row=True, hot_key_rows=hot_key_rows)
    return scanned.withColumn(alias or f"previous_{column}", F.col("_prev")[column]).drop("_prev")


def latest(history: DataFrame) -> DataFrame:
    """Current versions: rows whose validity has no end."""
    return history.where(F.col("row_is_active") == 1)


def as_of(history: DataFrame, instant: Column | str, start: str = "row_valid_from", end: str = "row_valid_to") -> DataFrame:
    """Versions valid at ``instant`` under half-open intervals."""
    t = F.lit(instant).cast("timestamp_ntz") if isinstance(instant, str) else instant
    return history.where((F.col(start) <= t) & (F.col(end).isNull() | (t < F.col(end))))


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column | Asc]) -> DataFrame:
    """Earliest row of each key under ``order``.

    Planned as a row number filtered to 1, which Spark turns into a partial
    top-1 before the shuffle and a final one after, so a hot key contributes
    at most one row per input partition to the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[o.sort() if isinstance(o, Asc) else o for o in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_by(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order``. Identical copies collapse."""
    return first_per_key(df, key, order)


def text_order(columns: list[str], descending: bool = False) -> list[Column]:
    """Order terms comparing columns as text; NULL lowest."""
    if descending:
        return [col(c).cast("string").desc_nulls_last() for c in columns]
    return [col(c).cast("string").asc_nulls_first() for c in columns]
