"""Reading raw change logs and published tables by path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSource:
    """A folder of Parquet tables named ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
