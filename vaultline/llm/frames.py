"""Shared DataFrame steps: running totals without a single big sort group,
joins that broadcast only after counting, and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A table of at most this many narrow rows may be broadcast (some tens of MB).
BROADCAST_ROWS = 1_000_000

#: Average number of rows one bucket of a running total holds.
BUCKET_ROWS = 20_000


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint if counting shows at most ``limit``
    rows; otherwise unchanged, and Spark joins it by shuffling. Give it
    narrow, stored tables only, since they are counted here."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def bucket_count(df: DataFrame, rows: int) -> int:
    """Buckets for ``rows`` rows: enough for every task of a shuffle to get
    several, and more as the table grows."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * tasks, rows // BUCKET_ROWS)


def running_total(
    df: DataFrame,
    group: list[str],
    tie: list[str],
    weight: Column,
    out: str,
    buckets: int,
) -> DataFrame:
    """Add ``out``: the summed ``weight`` of the rows that precede a row in
    its group, in a fixed pseudo-random order (a hash of ``tie``).

    With weight 1 this numbers the rows of each group from 0 without gaps.
    Rows are summed per hash bucket first, so a group that holds most of the
    table is spread over many tasks. Rows equal in every ``tie`` column get
    distinct places in an undefined order. ``df`` is read twice, so pass a
    stored table. Columns in ``group`` may be NULL; NULLs form one group.
    """
    order = F.xxhash64(*tie)
    keyed = df.withColumns({"_order": order, "_bucket": F.pmod(order, F.lit(buckets)), "_weight": weight.cast("long")})
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*group, "_bucket")
        .agg(F.sum("_weight").alias("_sum"))
        .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_bucket").alias("_of"),
                F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    same = F.col("_bucket") == F.col("_of")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    within = Window.partitionBy(*group, "_bucket").orderBy("_order", *tie).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum("_weight").over(within), F.lit(0))
    return (
        keyed.join(starts, same)
        .withColumn(out, total)
        .select(*df.columns, out)
    )


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def map_texts(
    df: DataFrame,
    text: str,
    per_text: Callable[[str], tuple],
    schema: str,
) -> DataFrame:
    """Replace the column ``text`` by the values ``per_text`` returns for it
    (NULL counts as empty); ``schema`` names and types them in order. All
    other columns pass through, except that a new one replaces one of the
    same name. Texts are handled one at a time, so memory is bounded by an
    Arrow batch."""
    added = StructType.fromDDL(schema)
    taken = {text, *(name.lower() for name in added.names)}
    kept = [c for c in df.columns if c not in taken and c.lower() not in taken]
    out_schema = df.select(*kept).schema
    for field in added:
        out_schema = out_schema.add(field)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [per_text(t or "") for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in arrow]
            made = [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in kept] + made, names=kept + arrow.names
            )

    return df.mapInArrow(run, out_schema)
