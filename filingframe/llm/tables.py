"""Helpers that several training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder once and go on from there.

    The shuffle files behind them are of no more use then, and are freed at once
    rather than when the driver next collects its garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for data frames made under it
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)
