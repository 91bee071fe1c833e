"""Numbers of business segments, products and regions next to the company's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.functions import ratio
from filingframe.operators.filings import clean_fact_condition, clean_filings

#: One ``axis=member`` part, which may end in a semicolon.
ONE_PART = r"^([^=;]+)=([^=;]+);?\z"


def segment_breakdown(num: DataFrame, sub: DataFrame, panel: DataFrame) -> DataFrame:
    """Latest annual-report numbers of each single part, with its share of the company's number.

    Facts that name several parts at once are left out, as they would count
    twice. ``panel`` gives the company's own number (``total``), which may be
    missing; the share is then null, as it is for a total of zero.
    """
    parts = num.where(clean_fact_condition(whole_company=False) & F.col("segments").rlike(ONE_PART)).select(
        "quarter", "adsh", "tag", "ddate", "value",
        F.regexp_extract("segments", ONE_PART, 1).alias("axis"), F.regexp_extract("segments", ONE_PART, 2).alias("member"))
    filings = clean_filings(sub, require_code=False).select("quarter", "adsh", "cik", "filed")
    latest = (parts.join(filings, ["quarter", "adsh"]).groupBy("cik", "tag", "ddate", "axis", "member")
              .agg(F.max(F.struct("filed", "adsh", "value"))["value"].alias("value")))
    totals = panel.select("cik", "tag", "ddate", F.col("value").alias("total"))
    return latest.join(totals, ["cik", "tag", "ddate"], "left").select(
        "cik", "tag", "ddate", "axis", "member", "value", "total", ratio("value", "total").alias("share"))
