"""Latest facts and industry totals maintained while facts and filings stream in.

Facts and filings arrive on two streams, in any relative order.  Each
micro-batch (``foreachBatch``):

1. cleans its new facts and filings,
2. joins new facts to every filing seen so far and new filings to every fact
   seen so far (within the same quarter and adsh),
3. merges the latest version per (cik, tag, ddate) into a keyed table,
4. records the batch's clean rows as seen (one folder per batch id, replaced
   on replay), and
5. for the totals job, republishes the industry totals from the keyed table.

Streaming progress lives in the checkpoint location, so a restart resumes
after the last committed batch; a replayed batch is absorbed by the
idempotent merge and the per-batch folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.operators import filings as fl
from filingframe.operators.industries import IndustryClassifier
from filingframe.operators.metrics import industry_totals, label_facts
from filingframe.schemas import METRIC_CATALOGUE
from filingframe.sources.csv_files import write_csv
from filingframe.streaming.keyed_table import KeyedTable, read_existing

FACT_FIELDS = ["quarter", "adsh", "tag", "ddate", "value"]
FILING_FIELDS = ["quarter", "adsh", "cik", "sic", "filed"]


def tagged_union(num_stream: DataFrame, sub_stream: DataFrame,
                 catalogue: dict[str, str] | None = None) -> DataFrame:
    """One stream of clean facts and clean filings, told apart by ``kind``."""
    tags = sorted(set((catalogue or METRIC_CATALOGUE).values()))
    facts = fl.clean_facts(num_stream, tags).select(*FACT_FIELDS)
    filings = fl.clean_filings(sub_stream).select(*FILING_FIELDS)
    def null(t: str) -> F.Column:
        return F.lit(None).cast(t)
    f = facts.select(F.lit("fact").alias("kind"), "quarter", "adsh", "tag", "ddate", "value",
                     null("bigint").alias("cik"), null("int").alias("sic"), null("int").alias("filed"))
    s = filings.select(F.lit("filing").alias("kind"), "quarter", "adsh", null("string").alias("tag"),
                       null("int").alias("ddate"), null("decimal(28,4)").alias("value"), "cik", "sic", "filed")
    return f.unionByName(s)


@dataclass
class LatestFactsMaintainer:
    """State folders and the keyed latest-facts table of one streaming job."""

    spark: SparkSession
    state_dir: str

    def __post_init__(self):
        self.state_dir = self.state_dir.rstrip("/")
        self.table = KeyedTable(self.spark, f"{self.state_dir}/latest", ["cik", "tag", "ddate"],
                                ["filed", "adsh", "value", "sic"], [])

    def _seen(self, kind: str, before_batch: int, quarters: list[str]) -> DataFrame | None:
        df = read_existing(self.spark, f"{self.state_dir}/seen_{kind}")
        return df and df.where((F.col("batch") < before_batch) & F.col("quarter").isin(quarters)).drop("batch")

    def process(self, batch: DataFrame, batch_id: int, before_merge=None) -> None:
        """Handle one micro-batch; ``before_merge(updates, batch_id)`` sees the
        batch's latest versions while the table still holds the old ones."""
        batch = batch.persist()
        try:
            new_facts = batch.where(F.col("kind") == "fact").select(*FACT_FIELDS)
            new_filings = batch.where(F.col("kind") == "filing").select(*FILING_FIELDS)
            quarters = [r[0] for r in batch.select("quarter").distinct().collect()]
            if not quarters:
                return
            old_filings = self._seen("filings", batch_id, quarters)
            old_facts = self._seen("facts", batch_id, quarters)
            filings_now = new_filings if old_filings is None else new_filings.unionByName(old_filings)
            pairs = fl.join_facts_filings(new_facts, filings_now)
            if old_facts is not None:
                pairs = pairs.unionByName(fl.join_facts_filings(old_facts, new_filings))
            updates = fl.latest_facts(pairs)
            if before_merge is not None:
                before_merge(updates, batch_id)
            self.table.merge(updates)
            for kind, df in (("facts", new_facts), ("filings", new_filings)):
                (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
                 .parquet(f"{self.state_dir}/seen_{kind}"))
        finally:
            batch.unpersist()

    def latest(self) -> DataFrame:
        return self.table.snapshot().select("cik", "tag", "ddate", "adsh", "filed", "sic", "value")


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "30 seconds")
    return writer.start()


def stream_latest_facts(num_stream: DataFrame, sub_stream: DataFrame, state_dir: str,
                        available_now: bool = True) -> DataFrame:
    """Run the latest-facts stream (to the end of the available input when
    ``available_now``) and return the keyed table."""
    spark = num_stream.sparkSession
    keeper = LatestFactsMaintainer(spark, state_dir)
    query = run_stream(tagged_union(num_stream, sub_stream), keeper.process, f"{state_dir}/checkpoint",
                       available_now)
    if available_now:
        query.awaitTermination()
    return keeper.latest()


def _partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of a partition column present under ``path`` (from the file listing)."""
    rows = read_existing(spark, path)
    files = rows.inputFiles() if rows else []
    return {part[len(column) + 1:] for f in files for part in f.split("/") if part.startswith(f"{column}=")}


def total_deltas(changes: DataFrame, classifier: IndustryClassifier,
                 catalogue: dict[str, str] | None = None) -> DataFrame:
    """Per (year, industry, metric): value and fact-count change when the
    ``old`` versions are replaced by the ``new`` ones."""
    plus = changes.select("cik", "tag", "ddate", F.col("new.sic").alias("sic"),
                          F.col("new.value").alias("value"), F.lit(1).alias("facts"))
    minus = changes.where(F.col("old").isNotNull()).select(
        "cik", "tag", "ddate", F.col("old.sic").alias("sic"), (-F.col("old.value")).alias("value"),
        F.lit(-1).alias("facts"))
    labelled = label_facts(plus.unionByName(minus), classifier, catalogue)
    return labelled.groupBy("year", "industry", "metric").agg(
        F.sum("value").alias("value"), F.sum("facts").alias("facts"))


def totals_from_deltas(spark: SparkSession, deltas_dir: str) -> DataFrame:
    """Current totals: the sum of every batch's deltas; emptied groups drop out."""
    d = spark.read.parquet(deltas_dir)
    g = d.groupBy("year", "industry", "metric").agg(
        F.sum("value").cast("decimal(38,4)").alias("value"), F.sum("facts").alias("facts"))
    return g.where(F.col("facts") > 0).select("year", "industry", "value", "metric")


def stream_industry_fundamentals(num_stream: DataFrame, sub_stream: DataFrame, classifier: IndustryClassifier,
                                 state_dir: str, out_dir: str, available_now: bool = True) -> DataFrame:
    """Keep yearly industry totals current while facts and filings stream in.

    Before a batch's versions are merged, the change they make to each
    (year, industry, metric) total is written as that batch's delta (once: a
    replayed batch finds its delta and reuses it).  The totals are the sum of
    all deltas and are republished (one CSV write) after every batch, so a
    replaced version moves its value out of one total and into another.
    """
    spark = num_stream.sparkSession
    keeper = LatestFactsMaintainer(spark, state_dir)
    deltas_dir = f"{keeper.state_dir}/deltas"

    def record_delta(updates: DataFrame, batch_id: int) -> None:
        if str(batch_id) in _partitions(spark, deltas_dir, "batch"):
            return
        delta = total_deltas(keeper.table.changes(updates), classifier).withColumn("batch", F.lit(batch_id))
        (delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(deltas_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        keeper.process(batch, batch_id, before_merge=record_delta)
        if _partitions(spark, deltas_dir, "batch"):
            write_csv(totals_from_deltas(spark, deltas_dir), out_dir)

    query = run_stream(tagged_union(num_stream, sub_stream), handle, f"{state_dir}/checkpoint", available_now)
    if available_now:
        query.awaitTermination()
    return totals_from_deltas(spark, deltas_dir)


def stream_filing_counts(sub_stream: DataFrame, state_dir: str, available_now: bool = True) -> DataFrame:
    """Distinct filings per accepted day and form, late rows included.

    Copies of a filing share its adsh, so a streaming ``dropDuplicates`` on
    adsh counts each filing once; no watermark is set, because late rows must
    still count.  The per-(day, form) counts are republished every batch.
    """
    spark = sub_stream.sparkSession
    out = f"{state_dir.rstrip('/')}/counts"
    counts = (sub_stream.select("adsh", "form", "accepted").dropDuplicates(["adsh"])
              .groupBy(F.to_date("accepted").alias("accepted_day"), "form")
              .agg(F.count(F.lit(1)).alias("filings")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return spark.read.parquet(out)
