"""Keyed Parquet tables merged by "latest version wins"."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of one level that are merged into one of the next.
RUNS_PER_LEVEL = 8
_LIST = "version long, runs array<struct<name: string, level: int>>"
#: What Spark says of a folder that is missing, or that only holds a write that never ended.
_NOTHING_YET = "PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"


def read_existing(spark: SparkSession, *paths: str) -> DataFrame | None:
    """The rows written to ``paths``, or None if there are none yet. Other errors are raised."""
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as err:
        if err.getCondition() not in _NOTHING_YET:
            raise
        return None


class KeyedTable:
    """An append-only table that keeps the greatest version of each key.

    A merge writes its rows as a new run, sorted by key, and then publishes the
    list of valid runs as one small file, which appears whole or not at all. A
    merge that stops in between leaves the table as it was, and its run is never
    read. Nothing is overwritten. Merging the same rows again, or in another
    order, gives the same table, so a replayed batch is harmless.

    Eight runs of one level are merged into one of the next. A row is thus
    written again only a few times, and a small batch never rewrites the table.
    Runs that were merged stay in the folder, where earlier readers may need
    them. One writer at a time may merge.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str], values: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.values = [v for v in values if v not in self.order]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.order, *self.values]

    def _published(self) -> tuple[int, list[tuple[str, int]]]:
        """The newest list of valid runs and its version."""
        lists = read_existing(self.spark, f"{self.path}/lists")
        newest = lists and lists.orderBy(F.desc("version")).first()
        return (newest["version"], [tuple(run) for run in newest["runs"]]) if newest else (0, [])

    def _publish(self, version: int, runs: list[tuple[str, int]]) -> None:
        self.spark.createDataFrame([(version, runs)], _LIST).coalesce(1).write.mode("append").parquet(f"{self.path}/lists")

    def _write(self, rows: DataFrame, level: int) -> tuple[str, int]:
        name = f"{level}-{uuid.uuid4().hex}"
        self._best(rows).sortWithinPartitions(*self.key).write.parquet(f"{self.path}/runs/{name}")
        return name, level

    def _read(self, runs: list[tuple[str, int]]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.path}/runs/{name}" for name, _ in runs]) if runs else None

    def _best(self, df: DataFrame) -> DataFrame:
        w = df.groupBy(*self.key).agg(F.max(F.struct(*self.order, *self.values)).alias("_w"))
        return w.select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in [*self.order, *self.values]])

    def merge(self, updates: DataFrame) -> None:
        """Add ``updates`` as a run, and merge the runs of each level that is full."""
        version, runs = self._published()
        runs.append(self._write(updates.select(*self.columns), 0))
        self._publish(version := version + 1, runs)
        level = 0
        while len(full := [run for run in runs if run[1] == level]) >= RUNS_PER_LEVEL:
            level += 1
            runs = [run for run in runs if run not in full] + [self._write(self._read(full), level)]
            self._publish(version := version + 1, runs)

    def changes(self, updates: DataFrame) -> DataFrame:
        """Keys whose held version ``updates`` would replace: key, ``new`` and
        ``old`` versions as structs (``old`` null for a new key)."""
        fields = [*self.order, *self.values]
        new = self._best(updates.select(*self.columns)).select(*self.key, F.struct(*fields).alias("new"))
        held = self._read(self._published()[1])
        if held is None:
            return new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
        old = self._best(held.join(new.select(*self.key), self.key, "left_semi")).select(*self.key, F.struct(*fields).alias("old"))
        return new.join(old, self.key, "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))

    def snapshot(self) -> DataFrame:
        current = self._read(self._published()[1])
        if current is None:
            raise FileNotFoundError(f"keyed table {self.path} holds no rows yet")
        return self._best(current.select(*self.columns))


class RunTable:
    """A keyed table stored merge-on-read: one partition per applied batch.

    ``apply`` writes a batch's best version per key as partition
    ``run=<id>`` in one job, replacing that partition if the batch was applied
    before, so re-applying changes nothing.  The partitions present are the
    record of what has been applied (a crashed write leaves none), so a rerun
    resumes after the last applied batch.  ``snapshot`` keeps the greatest
    version per key across runs with a two-phase aggregate.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str], values: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.values = [v for v in values if v not in self.order]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.order, *self.values]

    def applied(self) -> set[str]:
        runs = read_existing(self.spark, self.path)
        out = set()
        for f in runs.inputFiles() if runs else []:
            for part in f.split("/"):
                if part.startswith("run="):
                    from urllib.parse import unquote
                    out.add(unquote(part[len("run="):]))
        return out

    def _best(self, df: DataFrame) -> DataFrame:
        w = df.groupBy(*self.key).agg(F.max(F.struct(*self.order, *self.values)).alias("_w"))
        return w.select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in [*self.order, *self.values]])

    def apply(self, run_id: str, updates: DataFrame) -> None:
        best = self._best(updates.select(*self.columns)).withColumn("run", F.lit(run_id))
        (best.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(self.path))

    def snapshot(self) -> DataFrame:
        runs = read_existing(self.spark, self.path)
        if runs is None:
            raise FileNotFoundError(f"table {self.path} holds no runs yet")
        return self._best(runs.drop("run"))
