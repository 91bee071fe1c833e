"""The filing model: the shared stages every yearly figure starts from.

``FilingModel`` holds the input tables and builds, lazily, the stages of the
flagship job: clean facts and filings, their join within each quarter, the
latest version of each company number, and its year, industry and metric.
Each stage is a plain DataFrame, so queries built on it compose into one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.functions import period_year
from filingframe.operators import filings as fl
from filingframe.operators.industries import IndustryClassifier, industry_ranges
from filingframe.operators.metrics import label_facts
from filingframe.schemas import ANNUAL_FORM, METRIC_CATALOGUE
from filingframe.sources.tables import FilingTables


class FilingModel:
    def __init__(self, num: DataFrame, sub: DataFrame, industry_lines: DataFrame | None = None,
                 catalogue: dict[str, str] | None = None):
        self.num = num
        self.sub = sub
        self.industry_lines = industry_lines
        self.catalogue = dict(METRIC_CATALOGUE if catalogue is None else catalogue)

    @classmethod
    def from_tables(cls, tables: FilingTables, catalogue: dict[str, str] | None = None) -> "FilingModel":
        return cls(tables.num, tables.sub, tables.industry_lines, catalogue)

    @property
    def tags(self) -> list[str]:
        return sorted(set(self.catalogue.values()))

    # ----- industry ranges -------------------------------------------------
    @cached_property
    def ranges(self) -> DataFrame:
        if self.industry_lines is None:
            raise ValueError("this job needs the industry range file")
        return industry_ranges(self.industry_lines)

    @cached_property
    def classifier(self) -> IndustryClassifier:
        return IndustryClassifier.from_ranges(self.ranges)

    # ----- flagship stages -------------------------------------------------
    def clean_facts(self, tags=None) -> DataFrame:
        return fl.clean_facts(self.num, tags)

    def clean_filings(self, require_code: bool = True) -> DataFrame:
        return fl.clean_filings(self.sub, require_code=require_code)

    def joined(self, keep_qtrs: bool = False) -> DataFrame:
        """Clean catalogue facts paired with clean filings of the same quarter."""
        facts = self.clean_facts(self.tags)
        if not keep_qtrs:
            facts = facts.drop("qtrs")
        return fl.join_facts_filings(facts, self.clean_filings())

    def latest(self, as_of: int | None = None) -> DataFrame:
        j = self.joined()
        if as_of is not None:
            j = fl.as_of(j, as_of)
        return fl.latest_facts(j)

    def labelled(self, as_of: int | None = None) -> DataFrame:
        return label_facts(self.latest(as_of), self.classifier, self.catalogue)

    # ----- exploration panel ---------------------------------------------
    def panel(self) -> DataFrame:
        """Latest whole-company annual-report facts of every tag.

        Unlike the flagship stages, filings without a usable code take part;
        their industry is null.
        """
        facts = fl.clean_facts(self.num).drop("qtrs")
        filings = fl.clean_filings(self.sub, form=ANNUAL_FORM, require_code=False)
        latest = fl.latest_facts(fl.join_facts_filings(facts, filings))
        df = latest.withColumn("year", period_year("ddate"))
        df = self.classifier.classify(df, "sic", "industry")
        return df.select("tag", "industry", "cik", "year", "ddate", "value")

    def stage_counts(self) -> DataFrame:
        """Rows per quarter at each stage of the flagship job (0 when none)."""
        def per_quarter(df: DataFrame, stage: str) -> DataFrame:
            return df.groupBy("quarter").agg(F.count(F.lit(1)).alias("row_count")) \
                .withColumn("stage", F.lit(stage))

        joined = self.joined()
        latest = fl.latest_facts(joined)
        # The quarter of a winning row: the smallest quarter holding that exact row.
        winners = latest.join(joined, ["cik", "tag", "ddate", "adsh", "filed", "sic", "value"]) \
            .groupBy("cik", "tag", "ddate").agg(F.min("quarter").alias("quarter"))
        stages = [
            (self.num, "facts_raw"), (self.sub, "filings_raw"),
            (self.clean_facts(self.tags), "facts_clean"), (self.clean_filings(), "filings_clean"),
            (joined, "joined"), (winners, "latest"),
        ]
        counts = None
        for df, stage in stages:
            c = per_quarter(df, stage)
            counts = c if counts is None else counts.unionByName(c)
        quarters = self.num.select("quarter").union(self.sub.select("quarter")).distinct()
        grid = quarters.withColumn("stage", F.explode(F.array(*[F.lit(s) for _, s in stages])))
        return grid.join(counts, ["quarter", "stage"], "left").select(
            "quarter", "stage", F.coalesce("row_count", F.lit(0)).alias("row_count"))
