"""Batch upserts: merge each newly released quarter into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.operators import filings as fl
from filingframe.schemas import METRIC_TAGS
from filingframe.streaming.keyed_table import KeyedTable, RunTable

def upsert_latest_facts(spark: SparkSession, num: DataFrame, sub: DataFrame, table_dir: str,
                        quarters: list[str] | None = None, tags=METRIC_TAGS) -> DataFrame:
    """Merge quarters one at a time, in ascending order, into the latest-facts table.

    Each quarter's facts are joined to its filings and its latest version per
    number is written as one run of a merge-on-read table (one job per
    quarter).  Runs already present are skipped, so a rerun resumes after the
    last merged quarter; re-merging a quarter replaces its run with the same
    rows.  The table's rows are the latest version per (cik, tag, ddate).
    """
    table = RunTable(spark, f"{table_dir.rstrip('/')}/latest", ["cik", "tag", "ddate"],
                     ["filed", "adsh", "value", "sic"], [])
    if quarters is None:
        quarters = sorted(r[0] for r in num.select("quarter").union(sub.select("quarter")).distinct().collect())
    done = table.applied()
    facts = fl.clean_facts(num, tags).drop("qtrs")
    filings = fl.clean_filings(sub)
    for q in sorted(quarters):
        if q in done:
            continue
        pairs = fl.join_facts_filings(facts.where(F.col("quarter") == q), filings.where(F.col("quarter") == q))
        table.apply(q, fl.latest_facts(pairs))
    return table.snapshot().select("cik", "tag", "ddate", "adsh", "filed", "sic", "value")


def reapply(spark: SparkSession, num: DataFrame, sub: DataFrame, table_dir: str, quarter: str,
            tags=METRIC_TAGS) -> None:
    """Merge one quarter again (its run is replaced by the same rows)."""
    table = RunTable(spark, f"{table_dir.rstrip('/')}/latest", ["cik", "tag", "ddate"],
                     ["filed", "adsh", "value", "sic"], [])
    facts = fl.clean_facts(num, tags).drop("qtrs").where(F.col("quarter") == quarter)
    filings = fl.clean_filings(sub).where(F.col("quarter") == quarter)
    table.apply(quarter, fl.latest_facts(fl.join_facts_filings(facts, filings)))


COMPANY_ORDER = ["filed", "accepted", "adsh"]
COMPANY_VALUES = ["name", "sic", "countryba", "stprba"]


def upsert_companies(spark: SparkSession, sub_rows: DataFrame, table_dir: str) -> None:
    """Upsert filing rows into the company table keyed by cik.

    A row replaces the held one only when it is later by (filed, accepted,
    adsh), so an older filing never overwrites a newer one and applying the
    filings in any grouping or order gives the same table.
    """
    table = KeyedTable(spark, f"{table_dir.rstrip('/')}/companies", ["cik"], COMPANY_ORDER, COMPANY_VALUES)
    table.merge(sub_rows.select("cik", *COMPANY_ORDER, *COMPANY_VALUES))


def company_table(spark: SparkSession, table_dir: str, classifier) -> DataFrame:
    """The current company records with parsed code and industry."""
    from filingframe.functions import industry_code

    table = KeyedTable(spark, f"{table_dir.rstrip('/')}/companies", ["cik"], COMPANY_ORDER, COMPANY_VALUES)
    rows = table.snapshot().select("cik", "name", industry_code("sic").alias("sic"), "countryba", "stprba",
                                   F.col("filed").alias("last_filed"))
    return classifier.classify(rows, "sic", "industry").select(
        "cik", "name", "sic", "industry", "countryba", "stprba", "last_filed")
