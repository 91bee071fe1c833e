"""Version history of company numbers: every filed version, restatements,
ties on the latest filing date, amendments and point-in-time views.

``joined`` below is the output of
:func:`filingframe.operators.filings.join_facts_filings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions import latest_order, metric_of_tag, period_year
from filingframe.operators.filings import VERSION_KEY
from filingframe.operators.industries import IndustryClassifier

JOINED_COLUMNS = ["quarter", "adsh", "tag", "ddate", "value", "cik", "sic", "filed"]


def distinct_versions(joined: DataFrame) -> DataFrame:
    """Distinct rows of the joined facts (an exact repeat counts once)."""
    return joined.select(*JOINED_COLUMNS).distinct()


def fact_versions(joined: DataFrame) -> DataFrame:
    """Every version of each number with its 1-based position in filing order.

    Order: filed, adsh, value, code ascending, so ``version_no == versions`` is
    the latest version.  A window per number holds only that number's versions.
    """
    d = distinct_versions(joined)
    w = Window.partitionBy(*VERSION_KEY).orderBy("filed", "adsh", "value", "sic")
    return d.select(*VERSION_KEY,
                    F.row_number().over(w).cast("int").alias("version_no"),
                    F.count(F.lit(1)).over(Window.partitionBy(*VERSION_KEY)).cast("int").alias("versions"),
                    "adsh", "filed", "value")


def version_summary(joined: DataFrame) -> DataFrame:
    """Per number: version count, first and latest version (two-phase aggregate)."""
    d = distinct_versions(joined)
    return d.groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min(latest_order()).alias("first"), F.max(latest_order()).alias("latest"))


def restatements(joined: DataFrame) -> DataFrame:
    """Numbers whose latest value differs from the value first filed."""
    s = version_summary(joined).where((F.col("versions") >= 2)
                                      & (F.col("first.value") != F.col("latest.value")))
    return s.select(*VERSION_KEY, "versions",
                    F.col("first.filed").alias("first_filed"), F.col("first.value").alias("first_value"),
                    F.col("latest.filed").alias("latest_filed"), F.col("latest.value").alias("latest_value"),
                    (F.col("latest.value") - F.col("first.value")).cast("decimal(29,4)").alias("change"))


def restatement_rates(joined: DataFrame, classifier: IndustryClassifier,
                      catalogue: dict[str, str] | None = None) -> DataFrame:
    """Share of multiply filed numbers that were restated, by year, industry and metric."""
    s = version_summary(joined).where(F.col("versions") >= 2)
    s = s.select("tag", period_year("ddate").alias("year"), F.col("latest.sic").alias("sic"),
                 (F.col("first.value") != F.col("latest.value")).alias("restated"))
    s = classifier.classify(s, "sic", "industry")
    s = s.withColumn("metric", F.explode(metric_of_tag("tag", catalogue)))
    g = s.groupBy("year", "industry", "metric").agg(
        F.count(F.lit(1)).alias("key_count"),
        F.count(F.when(F.col("restated"), 1)).alias("restated"))
    return g.select("year", "industry", "metric", "key_count", "restated",
                    (F.col("restated") / F.col("key_count")).cast("double").alias("rate"))


def tied_latest_keys(joined: DataFrame) -> DataFrame:
    """Numbers whose latest filing date is shared by two or more distinct rows."""
    d = distinct_versions(joined)
    top = d.groupBy(*VERSION_KEY).agg(F.max("filed").alias("filed"))
    tied = d.join(top, [*VERSION_KEY, "filed"])
    g = tied.groupBy(*VERSION_KEY, "filed").agg(
        F.count(F.lit(1)).alias("tied_rows"), F.countDistinct("value").alias("tied_values"),
        F.max(F.struct("adsh", "value", "sic")).alias("w"))
    return g.where(F.col("tied_rows") >= 2).select(
        *VERSION_KEY, "filed", "tied_rows", "tied_values",
        F.col("w.adsh").alias("winner_adsh"), F.col("w.value").alias("winner_value"))


def duration_collisions(joined_with_qtrs: DataFrame) -> DataFrame:
    """Numbers reported both as a point in time and as a full year."""
    g = joined_with_qtrs.groupBy(*VERSION_KEY).agg(
        F.count(F.when(F.col("qtrs") == 0, 1)).alias("instant_rows"),
        F.count(F.when(F.col("qtrs") == 4, 1)).alias("duration_rows"))
    return g.where((F.col("instant_rows") > 0) & (F.col("duration_rows") > 0))


def multi_date_years(latest: DataFrame) -> DataFrame:
    """(cik, tag, year) groups holding two or more period dates."""
    g = latest.groupBy("cik", "tag", period_year("ddate").alias("year")).agg(
        F.countDistinct("ddate").alias("dates"), F.sum("value").alias("total"))
    return g.where(F.col("dates") >= 2)


def amendment_differences(amended: DataFrame, originals: DataFrame) -> DataFrame:
    """Amended numbers that differ from the latest earlier original.

    ``amended`` and ``originals`` hold (adsh, cik, tag, ddate, value, filed).
    For each distinct amended number the original is the one of the same
    (cik, tag, ddate) filed on or before it with the greatest filed, adsh and
    value: an equi-join on the number followed by a two-phase ``max``.
    """
    a = amended.select("adsh", "cik", "tag", "ddate", "value", "filed").distinct()
    o = originals.select("cik", "tag", "ddate", F.struct(
        F.col("filed"), F.col("adsh"), F.col("value")).alias("o"))
    pairs = a.join(o, VERSION_KEY).where(F.col("o.filed") <= F.col("filed"))
    best = pairs.groupBy("adsh", "cik", "tag", "ddate", "value").agg(F.max("o").alias("o"))
    return best.where(F.col("o.value") != F.col("value")).select(
        "cik", "tag", "ddate", F.col("adsh").alias("amend_adsh"), F.col("value").alias("amend_value"),
        F.col("o.adsh").alias("original_adsh"), F.col("o.value").alias("original_value"))


def restatement_impact(joined: DataFrame, classifier: IndustryClassifier,
                       catalogue: dict[str, str] | None = None) -> DataFrame:
    """How restatements moved the yearly industry totals.

    Per (year, industry, metric): ``first_value`` sums each number's first
    filed version and ``latest_value`` its latest version (each classified by
    its own filing's code); ``difference`` is latest minus first, a missing
    side counting as zero.
    """
    s = version_summary(joined)

    def totals(side: str, name: str) -> DataFrame:
        rows = s.select("tag", period_year("ddate").alias("year"), F.col(f"{side}.sic").alias("sic"),
                        F.col(f"{side}.value").alias("value"))
        rows = classifier.classify(rows, "sic", "industry").withColumn(
            "metric", F.explode(metric_of_tag("tag", catalogue)))
        return rows.groupBy("year", "industry", "metric").agg(F.sum("value").alias(name))

    both = totals("first", "first_value").join(totals("latest", "latest_value"),
                                               ["year", "industry", "metric"], "full_outer")
    diff = F.coalesce("latest_value", F.lit(0)) - F.coalesce("first_value", F.lit(0))
    return both.select("year", "industry", "metric", "first_value", "latest_value",
                       diff.cast("decimal(38,4)").alias("difference"))
