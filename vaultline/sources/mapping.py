"""The column mapping that types and renames raw log columns.

The mapping is a small seed table (one row per staged column): raw table,
raw column, target column, target type and position. It is read once per
table on the driver to build a single ``select``; the rows themselves are
never moved through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAPPING_COLUMNS = ("raw_table_name", "raw_column_name", "target_column_name", "target_data_type", "target_order_num")


@dataclass(frozen=True)
class ColumnMapping:
    raw_column: str
    target_column: str
    data_type: str
    position: int


def _table_name(c="raw_table_name"):
    return F.upper(F.trim(F.col(c)))


def mapping_table(config: DataFrame) -> DataFrame:
    """The mapping validated and normalised, one row per mapping row.

    Columns: ``table_name`` (upper case, blanks trimmed), ``position`` (int),
    ``raw_column_name``, ``target_column_name``, ``target_data_type``.
    Evaluating it fails if any mapping column is NULL, or if a table has
    two rows with the same position or the same target column.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MAPPING_COLUMNS])
    t = _table_name()
    same_pos = F.count(F.lit(1)).over(Window.partitionBy(t, F.col("target_order_num")))
    same_target = F.count(F.lit(1)).over(Window.partitionBy(t, F.col("target_column_name")))
    checked = (
        F.when(any_null, F.raise_error(F.lit("column mapping has a NULL value")))
        .when(same_pos > 1, F.raise_error(F.concat(F.lit("repeated mapping position in "), t)))
        .when(same_target > 1, F.raise_error(F.concat(F.lit("repeated target column in "), t)))
        .otherwise(t)
    )
    return config.select(
        checked.alias("table_name"),
        F.col("target_order_num").cast("int").alias("position"),
        "raw_column_name",
        "target_column_name",
        "target_data_type",
    )


def mapping_for(config: DataFrame, table: str) -> list[ColumnMapping]:
    """Mapping rows of one raw table in position order.

    Table names match ignoring case and surrounding blanks. Rows repeated
    verbatim count once.
    """
    rows = (
        config.where(_table_name() == table.strip().upper())
        .select("raw_column_name", "target_column_name", "target_data_type", F.col("target_order_num").cast("int"))
        .distinct()
        .orderBy("target_order_num", "raw_column_name")
        .collect()
    )
    return [ColumnMapping(r[0], r[1], r[2], r[3]) for r in rows]


MAPPING_SCHEMA = (
    "raw_table_name string, raw_column_name string, target_column_name string, target_data_type string, "
    "target_order_num decimal(10,0)"
)


def load_mapping_csv(spark, path: str) -> DataFrame:
    """Load the column mapping from CSV with its declared column types.

    The file has a header; any row that does not fit the declared types
    fails the load.
    """
    return spark.read.schema(MAPPING_SCHEMA).option("header", "true").option("mode", "FAILFAST").csv(path)
