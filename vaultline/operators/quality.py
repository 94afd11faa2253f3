"""Data-quality checks as DataFrames.

A check returns its violations; none means it passes. Row-level checks are
described by a ``RowCheck`` (a failing predicate) so that every check on
one table can be counted in a single aggregate (``count_failures``): the
table is scanned once however many checks it carries. Grouped checks
(uniqueness, accepted values, relationships) are aggregations or anti
joins. A predicate that evaluates to NULL is never a failure.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import micros_between


PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class RowCheck:
    """A check evaluated row by row: ``failing`` is true for a violating row.

    ``distinct_of`` makes the failure count the number of distinct failing
    values of that column instead of failing rows (accepted-values checks
    report one row per value).
    """

    check_name: str
    column_name: str
    failing: Column
    severity: str = ERROR
    distinct_of: str | None = None


def _failing(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def not_null(column: str, severity: str = ERROR, name: str = "not_null") -> RowCheck:
    return RowCheck(name, column, F.col(column).isNull(), severity)


def not_null_where(column: str, condition: Column, severity: str = ERROR) -> RowCheck:
    return RowCheck("not_null_where", column, _failing(condition & F.col(column).isNull()), severity)


def expression(rule: str, predicate: Column, where: Column | None = None, severity: str = ERROR) -> RowCheck:
    fail = _failing(~predicate)
    if where is not None:
        fail = fail & _failing(where)
    return RowCheck("expression", rule, fail, severity)


def matches_regex(column: str, pattern: str, severity: str = ERROR) -> RowCheck:
    """Whole-value match; use ``\\A`` and ``\\z`` anchors so a trailing line break fails."""
    c = F.col(column)
    return RowCheck("regex", column, _failing(c.isNotNull() & ~c.rlike(pattern)), severity)


def between(column: str, low, high, severity: str = ERROR) -> RowCheck:
    c = F.col(column)
    return RowCheck("between", column, _failing(~c.between(low, high)), severity)


def length_between(column: str, low: int, high: int, severity: str = ERROR) -> RowCheck:
    n = F.length(F.col(column))
    return RowCheck("length_between", column, _failing(~n.between(low, high)), severity)


def accepted_values(column: str, values: list, severity: str = ERROR) -> RowCheck:
    text = F.col(column).cast("string")
    fail = _failing(text.isNotNull() & ~text.isin([str(v) for v in values]))
    return RowCheck("accepted_values", column, fail, severity, distinct_of=column)


def count_failures(df: DataFrame, model: str, checks: list[RowCheck]) -> DataFrame:
    """Failure counts of all ``checks`` on ``df`` in one aggregate.

    Output: ``model, check_name, column_name, severity, failures``.
    """
    if not checks:
        raise ValueError("no checks")
    aggs = []
    for i, c in enumerate(checks):
        if c.distinct_of:
            aggs.append(F.count_distinct(F.when(c.failing, F.col(c.distinct_of).cast("string"))).alias(f"c{i}"))
        else:
            aggs.append(F.count_if(c.failing).alias(f"c{i}"))
    counts = df.agg(*aggs)
    labels = F.array(
        *[
            F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"),
                     F.lit(c.severity).alias("severity"), F.col(f"c{i}").cast("long").alias("failures"))
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.lit(model).alias("model"), F.inline(labels))


def violations(df: DataFrame, check: RowCheck) -> DataFrame:
    return df.where(check.failing)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row: ``value, record_count``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("_v"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
        .select(F.col("_v").alias("value"), "record_count")
    )


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Keys (NULL counted as a key) held by more than one row."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def values_outside(df: DataFrame, accepted: dict[str, list]) -> DataFrame:
    """Distinct non-NULL values outside the accepted ones of their column, with
    their counts: ``column_name, value, record_count``. All columns are checked
    in one pass, and only offending values reach the aggregate."""
    found = []
    for column, values in accepted.items():
        text = F.col(column).cast("string")
        outside = F.when(~text.isin([str(v) for v in values]), text)
        found.append(F.struct(F.lit(column).alias("column_name"), outside.alias("value")))
    rows = df.select(F.inline(F.filter(F.array(*found), lambda x: x["value"].isNotNull())))
    return rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("record_count"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no equal parent value: ``value, record_count``.

    The parent side is reduced to its distinct keys before the anti join;
    child rows are counted per value before joining, so the join sees one
    row per distinct child value.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    missing = counts.join(keys, counts["_v"] == keys["_pk"], "left_anti")
    return missing.select(F.col("_v").cast("string").alias("value"), "record_count")


def column_type(spark: SparkSession, df: DataFrame, model: str, column: str, expected: str) -> DataFrame:
    """One row comparing a column's type name with ``expected``; reads no data."""
    actual = df.schema[column].dataType.simpleString()
    return spark.createDataFrame(
        [(model, column, expected, actual, actual == expected)],
        "model string, column_name string, expected_type string, actual_type string, passed boolean",
    )


def grade(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit(PASS)).otherwise(severity)


def freshness(
    df: DataFrame,
    table_name: str,
    loaded_at: Column,
    as_of: str,
    warn_after_hours: int,
    error_after_hours: int,
) -> DataFrame:
    """Grade the age of the newest ``loaded_at`` at instant ``as_of``.

    ``error`` if older than the error threshold or if there is no value,
    else ``warn`` past the warn threshold, else ``pass``.
    """
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    t = F.lit(as_of).cast("timestamp_ntz")
    age = micros_between("max_loaded_at", t)
    hour = 3_600_000_000
    status = (
        F.when(F.col("max_loaded_at").isNull() | (age > F.lit(error_after_hours * hour)), F.lit(ERROR))
        .when(age > F.lit(warn_after_hours * hour), F.lit(WARN))
        .otherwise(F.lit(PASS))
    )
    return newest.select(
        F.lit(table_name).alias("table_name"),
        "max_loaded_at",
        F.lit(warn_after_hours).cast("int").alias("warn_after_hours"),
        F.lit(error_after_hours).cast("int").alias("error_after_hours"),
        status.alias("status"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def tagged_union(frames: dict[str, DataFrame], tag: str) -> DataFrame:
    """Concatenate result sets under a literal tag column, keeping duplicates."""
    return union_all([df.select(F.lit(name).alias(tag), *df.columns) for name, df in frames.items()])


def expected_rows_diff(actual: DataFrame, expected: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that differ between two tables on ``columns``, as multisets.

    ``side`` is ``unexpected`` for each copy in ``actual`` beyond its count
    in ``expected`` and ``missing`` for the reverse; NULL equals NULL.
    Planned as set differences (aggregations), so no row pairs are formed.
    """
    a = actual.select(*columns)
    e = expected.select(*columns)
    return a.exceptAll(e).select(F.lit("unexpected").alias("side"), *columns).unionByName(
        e.exceptAll(a).select(F.lit("missing").alias("side"), *columns)
    )
