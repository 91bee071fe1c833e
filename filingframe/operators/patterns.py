"""Tags that reports usually carry together, and reports that leave one out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.schemas import ANNUAL_FORM, TAXONOMY_PREFIX
from filingframe.session import work_dir

#: Reports that one task counts; each task sends one count per set and tag.
REPORTS_PER_TASK = 50_000
_BLOCK_REPORTS = 256


def reported_tags(num: DataFrame, sub: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """The distinct standard tags that each report of a form carries: adsh, tag."""
    reports = sub.where(F.col("form") == form).select("quarter", "adsh").distinct()
    carried = num.where(F.col("version").startswith(TAXONOMY_PREFIX)).select("quarter", "adsh", "tag").distinct()
    return carried.join(reports, ["quarter", "adsh"]).select("adsh", "tag").distinct()


def _blocks(batches: Iterator[pa.RecordBatch], tags: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Blocks of reports with a matrix that has 1 where a report carries a tag."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_REPORTS):
            part = batch.slice(start, _BLOCK_REPORTS)
            carried = np.zeros((part.num_rows, tags), dtype=np.float32)
            report = np.repeat(np.arange(part.num_rows), part["places"].value_lengths().to_numpy())
            carried[report, part["places"].flatten().to_numpy()] = 1
            yield part["adsh"], carried


class TagReports:
    """Reports with the common tags that each one carries, and the patterns among these.

    A pattern is a set of one or two tags that at least ``support_percent`` of all
    reports carry, and an expected tag that at least ``confidence_percent`` of those
    carry too. Only tags common enough for a pattern take part. They are few
    however many reports there are: at most a report's average number of tags
    times 10,000 over the product of both percentages. That bounds the sets and
    patterns as well, so tasks may hold all of them.
    """

    def __init__(self, reported: DataFrame, support_percent: int = 10, confidence_percent: int = 95):
        self.spark = reported.sparkSession
        self.confidence_percent = confidence_percent
        # Written once, one row per report, as the tables behind them are large and each count needs them.
        carried = self._written(reported.groupBy("adsh").agg(F.collect_set("tag").alias("tags")))
        total = carried.count()
        self.least = total * support_percent
        each = carried.select("adsh", F.explode("tags").alias("tag"))
        common = each.groupBy("tag").count().where(F.col("count") * 10_000 >= F.lit(self.least * confidence_percent))
        self.tags = sorted(row["tag"] for row in common.collect())
        numbered = self.spark.createDataFrame(list(enumerate(self.tags)), "place int, tag string")
        self.reports = self._written(each.join(F.broadcast(numbered), "tag").groupBy("adsh")
                                     .agg(F.collect_list("place").alias("places")).repartition(total // REPORTS_PER_TASK + 1))

    def _written(self, rows: DataFrame) -> DataFrame:
        path = work_dir(self.spark, "tag_reports")
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def _supported_sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tags of each set that enough reports carry (equal for a single tag), and its reports."""
        width = len(self.tags)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            together = np.zeros((width, width), dtype=np.int64)
            for _, carried in _blocks(batches, width):
                together += (carried.T @ carried).astype(np.int64)
            a, b = np.nonzero(np.triu(together))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, together[a, b])], names=["a", "b", "n"])

        sets = (self.reports.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
                .where(F.col("n") * 100 >= F.lit(self.least)).orderBy("a", "b").toPandas())
        return tuple(sets[c].to_numpy(np.int64) for c in ("a", "b", "n"))

    def patterns(self) -> DataFrame:
        """All patterns: ``tag``, ``second_tag`` (null for a set of one), ``expected_tag``,
        ``set_reports`` and ``full_reports``, which carry the expected tag too."""
        width, (a, b, n) = len(self.tags), self._supported_sets()

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            full = np.zeros((len(a), width), dtype=np.int64)
            for _, carried in _blocks(batches, width):
                full += ((carried[:, a] * carried[:, b]).T @ carried).astype(np.int64)
            at, expected = np.nonzero(full)
            other = (expected != a[at]) & (expected != b[at])
            at, expected = at[other], expected[other]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[at], b[at], expected, n[at], full[at, expected])],
                                             names=["a", "b", "expected", "set_reports", "full_reports"])

        counts = (self.reports.mapInArrow(count, "a long, b long, expected long, set_reports long, full_reports long")
                  .groupBy("a", "b", "expected", "set_reports").agg(F.sum("full_reports").alias("full_reports"))
                  .where(F.col("full_reports") * 100 >= F.col("set_reports") * self.confidence_percent))
        names = F.array(*map(F.lit, self.tags)) if self.tags else F.array().cast("array<string>")
        name = lambda place: F.get(names, F.col(place).cast("int"))
        return counts.select(name("a").alias("tag"), F.when(F.col("a") != F.col("b"), name("b")).alias("second_tag"),
                             name("expected").alias("expected_tag"), "set_reports", "full_reports")

    def broken(self, patterns: DataFrame) -> DataFrame:
        """Reports that carry a pattern's set but not its expected tag.

        Returns ``adsh``, ``missing_tag``, the number of such ``patterns`` and the
        greatest ``confidence`` among them.
        """
        places, tags = {tag: i for i, tag in enumerate(self.tags)}, self.tags
        rows = patterns.orderBy("expected_tag").toPandas()
        expected = rows["expected_tag"].map(places).to_numpy(np.int64)
        a = rows["tag"].map(places).to_numpy(np.int64)
        b = rows["second_tag"].fillna(rows["tag"]).map(places).to_numpy(np.int64)
        confidence = rows["full_reports"].to_numpy(np.float64) / rows["set_reports"].to_numpy()
        firsts = np.flatnonzero(np.diff(expected, prepend=-1))  # of each expected tag's patterns

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for adsh, carried in _blocks(batches, len(tags)):
                if not len(firsts):
                    continue
                broken = carried[:, a] * carried[:, b] * (1 - carried[:, expected])
                counts = np.add.reduceat(broken, firsts, axis=1).astype(np.int64)
                highest = np.maximum.reduceat(broken * confidence, firsts, axis=1)
                report, group = np.nonzero(counts)
                missing = [tags[i] for i in expected[firsts][group]]
                yield pa.RecordBatch.from_arrays(
                    [adsh.take(pa.array(report)), pa.array(missing, pa.string()), pa.array(counts[report, group]),
                     pa.array(highest[report, group])], names=["adsh", "missing_tag", "patterns", "confidence"])

        return self.reports.mapInArrow(find, "adsh string, missing_tag string, patterns long, confidence double")
