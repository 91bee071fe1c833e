"""What the numbers of tags say about each other: substitutes and sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.operators.filings import clean_facts
from filingframe.schemas import METRIC_TAGS


def tag_substitutes(panel: DataFrame, tags: Sequence[str] = METRIC_TAGS) -> DataFrame:
    """Tags that carry the same numbers as one of ``tags``, and what they would add.

    ``panel`` has one value per cik, tag and ddate. Each of its rows meets one row
    with the company's values of ``tags`` on that date, so tags are never paired
    with each other, and counts are summed per tag before they are listed.
    """
    values = panel.where(F.col("tag").isin(*tags)).groupBy("cik", "ddate").agg(
        *[F.max(F.when(F.col("tag") == tag, F.col("value"))).alias(f"value{i}") for i, tag in enumerate(tags)])
    rows = panel.select("cik", "ddate", F.col("tag").alias("other_tag"), "value").join(values, ["cik", "ddate"], "left")
    counted = rows.groupBy("other_tag").agg(F.count(F.lit(1)).alias("pairs"), *[
        F.struct(F.lit(tag).alias("tag"), F.count(f"value{i}").alias("shared"), F.count_if(F.col("value") == F.col(f"value{i}")).alias("equal"))
        .alias(f"tag{i}") for i, tag in enumerate(tags)])
    return (counted.withColumn("of", F.explode(F.array(*[f"tag{i}" for i in range(len(tags))])))
            .where((F.col("of.tag") != F.col("other_tag")) & (F.col("of.equal") > 0))
            .select("of.tag", "other_tag", F.col("of.shared").alias("shared_pairs"), F.col("of.equal").alias("equal_pairs"),
                    (F.col("pairs") - F.col("of.shared")).alias("added_pairs")))


STATEMENT = ["adsh", "ddate", "qtrs"]


def tag_sums(num: DataFrame) -> DataFrame:
    """Tags whose number is the exact sum of two others in most statements that hold all three.

    A statement is one filing's whole-company numbers for one date and duration;
    tags with several values or zero are left out of it. Each statement is one row
    with at most one number per tag, so its pairs of tags are compared where the
    row lies and never shuffled. Only triples found that way are then counted in
    all statements. They are named by tags, of which a taxonomy has a fixed number,
    so every task may hold the list.
    """
    held = (clean_facts(num).groupBy(*STATEMENT, "tag").agg(F.min("value").alias("value"), F.max("value").alias("most"))
            .where("value = most and value <> 0").select(*STATEMENT, F.struct("tag", F.col("value").cast("decimal(29,4)").alias("value")).alias("number")))
    statements = held.groupBy(*STATEMENT).agg(F.collect_list("number").alias("held"))
    pairs = (statements.select("held", F.explode("held").alias("a")).select("held", "a", F.explode("held").alias("b"))
             .where("a.tag < b.tag").select("held", F.col("a.tag").alias("part_a"), F.col("b.tag").alias("part_b"),
                                            (F.col("a.value") + F.col("b.value")).cast("decimal(29,4)").alias("sum")))
    triple = ["total", "part_a", "part_b"]
    exact = (pairs.where(F.array_contains("held.value", F.col("sum")))
             .select("part_a", "part_b", F.explode(F.filter("held", lambda number: number["value"] == F.col("sum"))["tag"]).alias("total"))
             .groupBy(*triple).agg(F.count(F.lit(1)).alias("sums")))
    together = pairs.join(F.broadcast(exact), ["part_a", "part_b"]).where(F.array_contains("held.tag", F.col("total")))
    return (together.groupBy(*triple).agg(F.count(F.lit(1)).alias("statements"), F.max("sums").alias("sums"))
            .where("2 * sums > statements"))
