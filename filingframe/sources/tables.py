"""Landed tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a partitioned dataset)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class FilingTables:
    """The three inputs of the filing jobs."""

    num: DataFrame
    sub: DataFrame
    industry_lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "FilingTables":
        return cls(read_table(spark, folder, "num"), read_table(spark, folder, "sub"),
                   read_table(spark, folder, "industry_lines"))
