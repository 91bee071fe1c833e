"""Fact and filing filters, the join within a quarter and version resolution.

Order matters: filter, join each fact to its filing inside the same quarter
folder, keep the latest version per company number, and only then classify.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.functions import industry_code, latest_order
from filingframe.schemas import ANNUAL_FORM, DURATIONS, METRIC_TAGS, TAXONOMY_PREFIX, UNIT

VERSION_KEY = ["cik", "tag", "ddate"]


def clean_fact_condition(taxonomy_prefix: str = TAXONOMY_PREFIX, unit: str = UNIT,
                         durations: Iterable[int] = DURATIONS, whole_company: bool = True):
    """Facts of one taxonomy and unit, for a point in time or a full year.

    They are numbers of the whole company or, on request, of its segments.
    """
    return (F.col("version").startswith(taxonomy_prefix)
            & F.col("value").isNotNull()
            & (F.col("segments").isNull() if whole_company else F.col("segments").isNotNull())
            & F.col("coreg").isNull()
            & (F.col("uom") == unit)
            & F.col("qtrs").isin(*list(durations)))


def clean_facts(num: DataFrame, tags: Iterable[str] | None = None,
                taxonomy_prefix: str = TAXONOMY_PREFIX, unit: str = UNIT,
                durations: Iterable[int] = DURATIONS) -> DataFrame:
    """Usable fact rows; ``tags`` (exact match) narrows them to a catalogue.

    Text comparisons are exact: ``'US-GAAP/2019'`` and ``'usd'`` do not pass.
    Repeated rows are kept.
    """
    cond = clean_fact_condition(taxonomy_prefix, unit, durations)
    if tags is not None:
        cond = cond & F.col("tag").isin(*list(tags))
    return num.where(cond).select("quarter", "adsh", "tag", "ddate", "qtrs", "value")


def clean_filings(sub: DataFrame, form: str = ANNUAL_FORM, require_code: bool = True) -> DataFrame:
    """Annual reports that were not superseded, with their parsed industry code.

    ``require_code`` drops filings whose code is null; it is applied before
    version resolution, so an older filing with a code can win.
    """
    df = (sub.where((F.col("prevrpt") == 0) & (F.col("form") == form))
          .select("quarter", "adsh", "cik", industry_code("sic").alias("sic"), "filed"))
    if require_code:
        df = df.where(F.col("sic").isNotNull())
    return df


def join_facts_filings(facts: DataFrame, filings: DataFrame) -> DataFrame:
    """Pair each fact with the filings of equal quarter and adsh.

    A fact never meets a filing from another quarter folder.  The join is left
    to the planner: the filing side is broadcast when its estimated size is
    under the broadcast threshold, otherwise both sides shuffle on
    ``(quarter, adsh)`` and adaptive execution splits a skewed filing.
    """
    return (facts.join(filings, ["quarter", "adsh"], "inner")
            .select("quarter", "adsh", "tag", "ddate", "value", "cik", "sic", "filed", *[
                c for c in facts.columns if c not in
                ("quarter", "adsh", "tag", "ddate", "value", "cik", "sic", "filed")]))


def catalogue_facts(num: DataFrame, sub: DataFrame, tags: Iterable[str] | None = METRIC_TAGS,
                    form: str = ANNUAL_FORM, require_code: bool = True) -> DataFrame:
    """Clean facts of the catalogue tags joined to their clean filings."""
    facts = clean_facts(num, tags).drop("qtrs")
    return join_facts_filings(facts, clean_filings(sub, form=form, require_code=require_code))


def latest_facts(joined: DataFrame) -> DataFrame:
    """One row per (cik, tag, ddate): the latest filed version.

    The winner has the greatest filed, then adsh, value and code.  A grouped
    ``max`` of that ordering key is a two-phase aggregate: each map task keeps
    one row per key before the shuffle, so a key repeated across many filings
    (or a hot key) never reaches one task whole.
    """
    return (joined.groupBy(*VERSION_KEY)
            .agg(F.max(latest_order()).alias("w"))
            .select(*VERSION_KEY,
                    F.col("w.adsh").alias("adsh"), F.col("w.filed").alias("filed"),
                    F.col("w.sic").alias("sic"), F.col("w.value").alias("value")))


def as_of(joined: DataFrame, as_of_date: int) -> DataFrame:
    """Rows of filings filed on or before a ``yyyyMMdd`` date."""
    return joined.where(F.col("filed") <= F.lit(int(as_of_date)))


# ----- single filters, each usable on its own ------------------------------

def filter_taxonomy(num: DataFrame, prefix: str = TAXONOMY_PREFIX) -> DataFrame:
    """Facts whose taxonomy starts with ``prefix`` (case counts)."""
    return num.where(F.col("version").startswith(prefix))


def filter_has_value(num: DataFrame) -> DataFrame:
    """Facts with a value; zero and negative values stay."""
    return num.where(F.col("value").isNotNull())


def filter_no_segment(num: DataFrame) -> DataFrame:
    """Whole-company totals, not segment breakdowns."""
    return num.where(F.col("segments").isNull())


def filter_no_coregistrant(num: DataFrame) -> DataFrame:
    """The filer's own facts, not a co-registrant's."""
    return num.where(F.col("coreg").isNull())


def filter_unit(num: DataFrame, unit: str = UNIT) -> DataFrame:
    """Facts in exactly one unit; nothing is converted."""
    return num.where(F.col("uom") == unit)


def filter_duration(num: DataFrame, durations: Iterable[int] = DURATIONS) -> DataFrame:
    """Point-in-time and full-year facts."""
    return num.where(F.col("qtrs").isin(*list(durations)))


def filter_tags(df: DataFrame, tags: Iterable[str] = METRIC_TAGS) -> DataFrame:
    """Rows whose tag is one of ``tags`` (exact)."""
    return df.where(F.col("tag").isin(*list(tags)))


def filter_not_superseded(sub: DataFrame) -> DataFrame:
    """Filings that no later amendment superseded."""
    return sub.where(F.col("prevrpt") == 0)


def filter_form(sub: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Filings of exactly one form (``'10-K '`` and ``'10-k'`` do not match ``'10-K'``)."""
    return sub.where(F.col("form") == form)


def filter_has_code(sub: DataFrame) -> DataFrame:
    """Filings whose industry code text parses to a whole number."""
    return sub.where(industry_code("sic").isNotNull())
