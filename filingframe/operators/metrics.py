"""Yearly industry figures built from the latest catalogue facts.

Input of most functions is a *labelled* latest-facts frame: one row per kept
fact and metric label, with ``cik, tag, ddate, value, year, industry, metric``
(see :func:`label_facts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions import metric_of_tag, period_year, ratio
from filingframe.operators.industries import IndustryClassifier
from filingframe.schemas import METRIC_CATALOGUE, METRIC_LABELS

YEAR_INDUSTRY = ["year", "industry"]


def label_facts(latest: DataFrame, classifier: IndustryClassifier,
                catalogue: dict[str, str] | None = None) -> DataFrame:
    """Add period year, industry of the kept row's code, and metric label.

    A tag feeding two metrics yields one row per metric; tags outside the
    catalogue drop out.
    """
    catalogue = METRIC_CATALOGUE if catalogue is None else catalogue
    df = latest.withColumn("year", period_year("ddate"))
    df = classifier.classify(df, "sic", "industry")
    return df.withColumn("metric", F.explode(metric_of_tag("tag", catalogue)))


def industry_totals(labelled: DataFrame) -> DataFrame:
    """Exact sum per (year, industry, metric): year, industry, value, metric."""
    return (labelled.groupBy("year", "industry", "metric")
            .agg(F.sum("value").alias("value"))
            .select("year", "industry", "value", "metric"))


def industry_year_total(latest: DataFrame, classifier: IndustryClassifier, label: str) -> DataFrame:
    """Sum of one tag's latest facts by year and industry, labelled ``label``."""
    df = classifier.classify(latest.withColumn("year", period_year("ddate")), "sic", "industry")
    return (df.groupBy("year", "industry").agg(F.sum("value").alias("value"))
            .select("year", "industry", "value", F.lit(label).alias("metric")))


def _pivot_metrics(df: DataFrame, keys: list[str], labels=None) -> DataFrame:
    labels = METRIC_LABELS if labels is None else labels
    return df.groupBy(*keys).agg(*[
        F.sum(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in labels])


def industry_metrics_wide(labelled: DataFrame) -> DataFrame:
    """One row per (year, industry); each metric total side by side, null when absent."""
    return _pivot_metrics(labelled, YEAR_INDUSTRY)


def ratios(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Return on assets and equity, equity ratio and capital intensity, as doubles."""
    return wide.select(
        *keys,
        ratio("profits", "assets").alias("roa"),
        ratio("profits", "stockholders_equity").alias("roe"),
        ratio("stockholders_equity", "assets").alias("equity_ratio"),
        ratio("capital_expenditures", "assets").alias("capex_ratio"))


def growth() -> F.Column:
    """Change from ``prev_value`` to ``value`` as a share of the former, null when that is zero."""
    change = F.col("value") - F.col("prev_value")
    return F.when(F.col("prev_value") != 0, change.cast("double") / F.abs(F.col("prev_value")).cast("double")).alias("growth")


def year_over_year(df: DataFrame, keys: list[str], four_digit_years: bool = False) -> DataFrame:
    """Join each (keys, year) total to the same keys' total of the previous year.

    ``df`` holds keys, year and value.  Gaps are not bridged: a year without
    the immediately preceding one gives no row.
    """
    cur = df.withColumn("_y", F.col("year").try_cast("int"))
    if four_digit_years:
        cur = cur.where(F.col("year").rlike("^[0-9]{4}$"))
    prev = cur.select(*keys, (F.col("_y") + 1).alias("_y"), F.col("value").alias("prev_value"))
    out = cur.join(prev, [*keys, "_y"], "inner")
    change = F.col("value") - F.col("prev_value")
    return out.select(*keys, "year", "prev_value", "value", change.alias("change"), growth())


def industry_yoy_growth(totals: DataFrame) -> DataFrame:
    g = year_over_year(totals, ["industry", "metric"], four_digit_years=True)
    return g.select("year", "industry", "metric", "prev_value", "value", "change", "growth")


def industry_growth_sources(labelled: DataFrame) -> DataFrame:
    """Split each industry total's change from the year before by what its companies did.

    ``continuing`` companies were in the industry in both years, ``entered`` ones
    had no total of the metric anywhere the year before, ``departed`` ones have
    none any more, and ``switched`` ones came from or went to other industries.
    The four parts add up to the change exactly.

    Each company total appears once as this year's and once, a year later, as last
    year's, so both directions are compared in one grouping per company.
    """
    company = (labelled.where(F.col("year").rlike("^[0-9]{4}$"))
               .groupBy("cik", "metric", F.col("year").cast("int").alias("year"), "industry").agg(F.sum("value").alias("value")))
    current = company.select("cik", "metric", "year", "industry", F.col("value").alias("now"), F.lit(None).cast("decimal(38,4)").alias("before"))
    previous = company.select("cik", "metric", F.col("year") + 1, "industry", F.lit(None).cast("decimal(38,4)"), "value")
    both = current.union(previous).groupBy("cik", "metric", "year", "industry").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    anywhere = Window.partitionBy("cik", "metric", "year")  # a row per industry of one company
    both = both.withColumns({"had_any": F.count("before").over(anywhere) > 0, "has_any": F.count("now").over(anywhere) > 0})
    now, before = F.coalesce("now", F.lit(0)), F.coalesce("before", F.lit(0))
    stayed = F.col("now").isNotNull() & F.col("before").isNotNull()
    part = (F.when(stayed, "continuing").when(F.col("now").isNotNull() & ~F.col("had_any"), "entered")
            .when(F.col("before").isNotNull() & ~F.col("has_any"), "departed").otherwise("switched"))
    total = lambda which: F.coalesce(F.sum(F.when(F.col("part") == which, F.col("difference"))), F.lit(0)).cast("decimal(38,4)").alias(which)
    return (both.withColumns({"part": part, "difference": (now - before).cast("decimal(38,4)")})
            .groupBy("year", "industry", "metric")
            .agg(F.sum("difference").alias("change"), *[total(p) for p in ("continuing", "entered", "departed", "switched")],
                 F.count("now").alias("companies"), F.count("before").alias("companies_before"))
            .where("companies > 0 and companies_before > 0")
            .select(F.lpad(F.col("year").cast("string"), 4, "0").alias("year"), "industry", "metric",
                    "change", "continuing", "entered", "departed", "switched"))


def industry_rollup(totals: DataFrame) -> DataFrame:
    """Industry rows, per-year subtotals over industries and per-metric grand totals."""
    r = (totals.rollup("metric", "year", "industry")
         .agg(F.sum("value").alias("value"), F.grouping_id().alias("_g")))
    # grouping_id bits (metric, year, industry): 0 all present, 1 industry rolled up, 3 year too.
    level = (F.when(F.col("_g") == 0, "industry").when(F.col("_g") == 1, "year")
             .when(F.col("_g") == 3, "all"))
    return (r.withColumn("rollup_level", level).where(F.col("rollup_level").isNotNull())
            .select("rollup_level", "year", "industry", "metric", "value"))


def industry_company_counts(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("year", "industry", "metric")
            .agg(F.countDistinct("cik").alias("companies"), F.count(F.lit(1)).alias("facts")))


def approx_company_counts(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies; mergeable partial sketches, no distinct shuffle."""
    return (labelled.groupBy("year", "industry", "metric")
            .agg(F.approx_count_distinct("cik", rsd).cast("double").alias("companies_approx")))


def cumulative_profits(totals: DataFrame, label: str = "profits") -> DataFrame:
    """Running total of one metric per industry over integer years.

    ``totals`` has one row per (year, industry, metric), so each industry's
    window holds at most one row per year.
    """
    w = (Window.partitionBy("industry").orderBy(F.col("year").try_cast("int"))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    p = totals.where(F.col("metric") == label)
    return p.select("year", "industry", "value", F.sum("value").over(w).alias("cumulative"))


def metric_coverage(labelled: DataFrame, labels=None) -> DataFrame:
    """Companies reporting each metric against all companies with any metric."""
    labels = METRIC_LABELS if labels is None else labels
    pairs = labelled.select("year", "industry", "metric", "cik").distinct()
    companies = pairs.groupBy("year", "industry").agg(F.countDistinct("cik").alias("companies"))
    reporting = pairs.groupBy("year", "industry", "metric").agg(F.count(F.lit(1)).alias("reporting"))
    grid = companies.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in labels])))
    out = grid.join(reporting, ["year", "industry", "metric"], "left")
    return out.select("year", "industry", "metric", "companies",
                      F.coalesce("reporting", F.lit(0)).cast("long").alias("reporting"),
                      (F.coalesce("reporting", F.lit(0)) / F.col("companies")).cast("double").alias("coverage"))
