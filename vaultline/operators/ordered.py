"""Skew-safe ordered scans within a key.

A window partitioned by an entity key sends every version of that entity
to one task. Change logs have hot keys (a sandbox record re-saved all the
time can hold a large share of a log), so a plain ``Window.partitionBy(key)``
would sort that share in a single task.

``ordered_scan`` computes, for every row, the following row and/or the
preceding row of the same key and optionally a running maximum over the
preceding rows, under a total order whose first term is a time column:

1. Hot keys are found by counting the rows of every key (see ``hot_keys``).
2. Rows of hot keys get a time bucket (hour of the time column; NULL times
   last), other rows bucket 0. The window runs on ``(key, bucket)``, so a
   hot key is spread over as many tasks as it has busy hours.
3. Each bucket's first and last rows are found by one aggregate over the
   rows of hot keys (combined map-side); a window over that small table
   (one row per bucket) yields the row that follows or precedes each
   bucket, and it is joined back on ``(key, bucket)``, which is already
   the partitioning of the big side.

Which keys count as hot only changes the physical plan, never the result:
the bucketed path is exact for any key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per key above which a key is split by time bucket; a session setting
# overrides it so that a cluster can tune it to executor memory.
HOT_KEY_ROWS_CONF = "vaultline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
NULL_TIME_BUCKET = 2**62


@dataclass(frozen=True)
class Asc:
    """One ascending ordering term, with NULLs first or last."""

    expr: Column
    nulls_last: bool = False

    def sort(self) -> Column:
        return self.expr.asc_nulls_last() if self.nulls_last else self.expr.asc_nulls_first()

    def key_fields(self) -> list[Column]:
        marker = self.expr.isNull() if self.nulls_last else self.expr.isNotNull()
        return [marker, self.expr]


def sort_columns(order: list[Asc]) -> list[Column]:
    """Window ordering of ``order``."""
    return [a.sort() for a in order]


def order_key(order: list[Asc]) -> Column:
    """A struct whose natural ordering is ``order`` (for ``min_by``/``max_by``)."""
    fields = [f for a in order for f in a.key_fields()]
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def _hot_key_rows(df: DataFrame, override: int | None) -> int:
    if override is not None:
        return override
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """All keys with at least ``min_rows`` rows.

    Keys are counted exactly, so every use of the list in a plan sees the
    same keys. A table of R rows has at most ``R / min_rows`` of them, a
    millionth of its rows by default, which bounds the list's size.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return counted.where(F.col("count") >= min_rows).select(key, F.lit(True).alias("_hot"))


def _hour_bucket(ts: Column) -> Column:
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return F.when(ts.isNull(), F.lit(NULL_TIME_BUCKET)).otherwise(days * 24 + F.hour(ts))


def ordered_scan(
    df: DataFrame,
    key: str,
    order: list[Asc],
    time_col: str,
    *,
    carry: list[str],
    next_row: bool = False,
    prev_row: bool = False,
    prefix_max: str | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Add neighbour values within ``key`` under ``order``.

    ``order`` must be a total order whose first term is ``time_col`` with
    NULLs last. Adds ``_next`` (struct of ``carry`` from the following row;
    NULL for the last row), ``_prev`` (the same for the preceding row) and
    ``_prefix_max`` (greatest ``prefix_max`` over the rows strictly before).
    Rows with a NULL key are scanned as one group.
    """
    threshold = _hot_key_rows(df, hot_key_rows)
    hot = hot_keys(df, key, threshold)
    ts = F.col(time_col)
    b = df.join(F.broadcast(hot), on=key, how="left").withColumn("_hot", F.coalesce(F.col("_hot"), F.lit(False)))
    b = b.withColumn("_bucket", F.when(F.col("_hot"), _hour_bucket(ts)).otherwise(F.lit(0)))

    w = Window.partitionBy(key, "_bucket").orderBy(*sort_columns(order))

    def beside(shifted: Callable[..., Column]) -> Column:
        # Built after the window, so that rows do not carry these values twice through the shuffle.
        return F.when(shifted(F.lit(True)).over(w), F.struct(*[shifted(c).over(w).alias(c) for c in carry]))

    x = b
    if next_row:
        x = x.withColumn("_next", beside(F.lead)).withColumn("_last", F.col("_next").isNull())
    if prev_row:
        x = x.withColumn("_prev", beside(F.lag)).withColumn("_first", F.col("_prev").isNull())
    if prefix_max:
        x = x.withColumn("_prefix_max", F.max(prefix_max).over(w.rowsBetween(Window.unboundedPreceding, -1)))

    # Edges of the buckets of hot keys: one aggregate over hot rows only,
    # combined map-side, so its shuffle carries one row per bucket and task.
    okey = order_key(order)
    row = F.struct(*carry)
    aggs = [F.min_by(row, okey).alias("_bfirst"), F.max_by(row, okey).alias("_blast")]
    if prefix_max:
        aggs.append(F.max(prefix_max).alias("_bmax"))
    edges = b.where(F.col("_hot")).groupBy(key, "_bucket").agg(*aggs)
    wb = Window.partitionBy(key).orderBy("_bucket")
    fix_cols = []
    if next_row:
        edges = edges.withColumn("_bnext", F.lead("_bfirst").over(wb))
        fix_cols.append("_bnext")
    if prev_row:
        edges = edges.withColumn("_bprev", F.lag("_blast").over(wb))
        fix_cols.append("_bprev")
    if prefix_max:
        edges = edges.withColumn("_bprefix", F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
        fix_cols.append("_bprefix")
    x = x.join(edges.select(key, "_bucket", *fix_cols), on=[key, "_bucket"], how="left")
    if next_row:
        x = x.withColumn("_next", F.when(F.col("_last"), F.col("_bnext")).otherwise(F.col("_next")))
    if prev_row:
        x = x.withColumn("_prev", F.when(F.col("_first"), F.col("_bprev")).otherwise(F.col("_prev")))
    if prefix_max:
        x = x.withColumn("_prefix_max", F.greatest(F.col("_prefix_max"), F.col("_bprefix")))
    drop = ["_hot", "_bucket", *fix_cols] + (["_last"] if next_row else []) + (["_first"] if prev_row else [])
    return x.drop(*drop)
