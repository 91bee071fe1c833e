"""Industry range file parsing, validation and code classification.

The range file is a small configuration file (tens of lines, it does not grow
with the data): a stripped line ending in ``:`` names an industry, any other
non-blank line is an inclusive ``lo-hi`` code range of the industry named last
before it.  File order is priority.  A repeated name discards the ranges listed
under its earlier occurrence but keeps its first priority.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.functions import industry_code, strip_space
from filingframe.schemas import UNCLASSIFIED

_RANGE = r"^([0-9]+)\s*-\s*([0-9]+)$"

# Expanded lookups up to this many codes are broadcast (about 40 bytes a code);
# wider range files fall back to a range join against the data's distinct codes.
MAX_LOOKUP_CODES = 2_000_000
# Ranges up to this many are kept as a local relation and broadcast; a longer
# table stays a DataFrame and is joined without a hint.
MAX_BROADCAST_RANGES = 100_000


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Classify each non-blank line and attach its owning name line.

    Columns: line_no, text, is_name, name, owner_line, owner_name, lo, hi,
    first_line (first line naming the same name), last_line (last one),
    priority (1-based order of first appearance of the owning name) and
    problem.  ``problem`` names a range line before any name, or a line that
    is neither a name nor a range; :func:`industry_ranges` fails on such a line.

    The file is a small configuration file, so it is brought into a single
    partition once; every window below then runs without a shuffle.
    """
    s = (lines.coalesce(1).select("line_no", strip_space("line").alias("text"))
         .where(F.col("text") != ""))
    is_name = F.col("text").endswith(":")
    s = s.select(
        "line_no", "text", is_name.alias("is_name"),
        F.when(is_name, F.expr("substring(text, 1, length(text) - 1)")).alias("name"))
    upto_here = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    s = s.select("*", F.last(F.when(F.col("is_name"), F.col("line_no")), ignorenulls=True)
                 .over(upto_here).alias("owner_line"),
                 F.last("name", ignorenulls=True).over(upto_here).alias("owner_name"))
    by_name = Window.partitionBy("owner_name")
    s = s.select("*", F.min(F.when(F.col("is_name"), F.col("line_no"))).over(by_name).alias("first_line"),
                 F.max(F.when(F.col("is_name"), F.col("line_no"))).over(by_name).alias("last_line"))
    priority = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("first_line")))
    lo = F.regexp_extract("text", _RANGE, 1).try_cast("int")
    hi = F.regexp_extract("text", _RANGE, 2).try_cast("int")
    bad = (~F.col("is_name")) & (~F.col("text").rlike(_RANGE) | lo.isNull() | hi.isNull())
    orphan = (~F.col("is_name")) & F.col("owner_line").isNull()
    problem = (F.when(bad, F.concat(F.lit("malformed range line "), F.col("line_no").cast("string"),
                                    F.lit(": "), F.col("text")))
               .when(orphan, F.concat(F.lit("range line before any industry name: "),
                                      F.col("line_no").cast("string"))))
    return s.select("*", F.when(F.col("first_line").isNotNull(), priority).cast("int").alias("priority"),
                    F.when(~F.col("is_name"), lo).alias("lo"),
                    F.when(~F.col("is_name"), hi).alias("hi"), problem.alias("problem"))


def industry_ranges(lines: DataFrame) -> DataFrame:
    """Prioritized inclusive ranges: priority, industry, sic_lo, sic_hi.

    Reversed ranges and ranges discarded by a repeated name give no row.
    """
    p = parsed_lines(lines)
    kept = p.where(~F.col("is_name") & (F.col("owner_line") == F.col("last_line"))
                   & (F.col("lo") <= F.col("hi")))
    ranges = kept.select("priority", F.col("owner_name").alias("industry"),
                         F.col("lo").alias("sic_lo"), F.col("hi").alias("sic_hi"))
    # Any malformed or orphaned line fails the job when the ranges are read.
    errors = p.where(F.col("problem").isNotNull()).select(
        F.raise_error(F.col("problem")).cast("int").alias("priority"), F.lit(None).cast("string").alias("industry"),
        F.lit(None).cast("int").alias("sic_lo"), F.lit(None).cast("int").alias("sic_hi"))
    return ranges.unionByName(errors)


def range_issues(lines: DataFrame) -> DataFrame:
    """Problems in the range file, one row per issue.

    kinds: ``reversed`` (lo > hi), ``repeated_name`` (other_line_no is the first
    naming line), ``discarded`` (a range dropped by a later repeat of its name)
    and ``overlap`` (two kept ranges of different industries sharing a code,
    reported at the smaller line_no).
    """
    p = parsed_lines(lines)
    ranges = p.where(~F.col("is_name"))
    out = ["kind", "line_no", "other_line_no", "industry", "sic_lo", "sic_hi"]
    reversed_ = ranges.where(F.col("lo") > F.col("hi")).select(
        F.lit("reversed").alias("kind"), "line_no", F.lit(None).cast("int").alias("other_line_no"),
        F.col("owner_name").alias("industry"), F.col("lo").alias("sic_lo"), F.col("hi").alias("sic_hi"))
    repeated = p.where(F.col("is_name") & (F.col("line_no") != F.col("first_line"))).select(
        F.lit("repeated_name").alias("kind"), "line_no", F.col("first_line").alias("other_line_no"),
        F.col("name").alias("industry"), F.lit(None).cast("int").alias("sic_lo"),
        F.lit(None).cast("int").alias("sic_hi"))
    discarded = ranges.where(F.col("owner_line") != F.col("last_line")).select(
        F.lit("discarded").alias("kind"), "line_no", F.lit(None).cast("int").alias("other_line_no"),
        F.col("owner_name").alias("industry"), F.col("lo").alias("sic_lo"), F.col("hi").alias("sic_hi"))
    kept = ranges.where((F.col("owner_line") == F.col("last_line")) & (F.col("lo") <= F.col("hi"))) \
        .select("line_no", "owner_name", "lo", "hi")
    a, b = kept.alias("a"), kept.alias("b")
    # Both sides are the kept lines of the configuration file, so this join is tiny.
    overlap = a.join(b, (F.col("a.line_no") < F.col("b.line_no"))
                     & (F.col("a.owner_name") != F.col("b.owner_name"))
                     & (F.col("a.lo") <= F.col("b.hi")) & (F.col("b.lo") <= F.col("a.hi"))).select(
        F.lit("overlap").alias("kind"), F.col("a.line_no").alias("line_no"),
        F.col("b.line_no").alias("other_line_no"), F.col("a.owner_name").alias("industry"),
        F.col("a.lo").alias("sic_lo"), F.col("a.hi").alias("sic_hi"))
    return reversed_.unionByName(repeated).unionByName(discarded).unionByName(overlap).select(*out)


def expanded_lookup(ranges: DataFrame) -> DataFrame:
    """Every code some range holds, with the industry of its best-priority range."""
    return (ranges.select(F.explode(F.sequence("sic_lo", "sic_hi")).alias("code"),
                          F.struct("priority", "industry").alias("p"))
            .groupBy("code").agg(F.min("p").alias("p"))
            .select("code", F.col("p.industry").alias("industry"), F.col("p.priority").alias("priority")))


@dataclass
class IndustryClassifier:
    """Maps industry codes to industries with a join whose small side is bounded.

    On creation it reads the parsed range table once (a single small job):
    when the ranges expand to at most ``MAX_LOOKUP_CODES`` codes, the expanded
    lookup is broadcast into an equi-join (a ``BroadcastHashJoin``); otherwise
    the distinct codes of the data are matched against the broadcast range
    table and joined back without a hint.
    """

    ranges: DataFrame
    width: int
    range_count: int

    @classmethod
    def from_ranges(cls, ranges: DataFrame) -> "IndustryClassifier":
        """Read the parsed range table once and, up to ``MAX_BROADCAST_RANGES`` rows,
        keep it as a local relation, so later plans neither reparse the file nor
        rerun its checks."""
        rows = ranges.limit(MAX_BROADCAST_RANGES + 1).collect()
        if len(rows) > MAX_BROADCAST_RANGES:
            size = F.sum(F.greatest(F.col("sic_hi").cast("long") - F.col("sic_lo") + 1, F.lit(0)))
            width, count = ranges.agg(size, F.count(F.lit(1))).first()
            return cls(ranges, width, count)
        local = ranges.sparkSession.createDataFrame(rows, ranges.schema)
        width = sum(int(r["sic_hi"]) - int(r["sic_lo"]) + 1 for r in rows)
        return cls(local, width, len(rows))

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "IndustryClassifier":
        return cls.from_ranges(industry_ranges(lines))

    @property
    def broadcastable(self) -> bool:
        return self.width <= MAX_LOOKUP_CODES

    def lookup_for(self, codes: DataFrame) -> DataFrame:
        """(code, industry, priority) for the distinct non-null codes given; no row when unmatched."""
        if self.broadcastable:
            return expanded_lookup(self.ranges)
        distinct = codes.select(F.col(codes.columns[0]).alias("code")).where("code is not null").distinct()
        r = F.broadcast(self.ranges) if self.range_count <= MAX_BROADCAST_RANGES else self.ranges
        return (distinct.join(r, (F.col("code") >= F.col("sic_lo")) & (F.col("code") <= F.col("sic_hi")))
                .groupBy("code").agg(F.min(F.struct("priority", "industry")).alias("p"))
                .select("code", F.col("p.industry").alias("industry"), F.col("p.priority").alias("priority")))

    def classify(self, df: DataFrame, code_col: str = "sic", out_col: str = "industry",
                 priority_col: str | None = None) -> DataFrame:
        """Add ``out_col``: the code's industry, ``Other`` when no range holds
        it, null when the code is null.  The row count never changes."""
        lk = self.lookup_for(df.select(code_col))
        lk = lk.select(F.col("code").alias("__code"), F.col("industry").alias("__industry"),
                       F.col("priority").alias("__priority"))
        if self.broadcastable:
            lk = F.broadcast(lk)
        joined = df.join(lk, df[code_col] == lk["__code"], "left")
        industry: Column = F.when(F.col(code_col).isNotNull(),
                                  F.coalesce(F.col("__industry"), F.lit(UNCLASSIFIED)))
        joined = joined.withColumn(out_col, industry)
        if priority_col:
            joined = joined.withColumn(priority_col, F.col("__priority"))
        return joined.drop("__code", "__industry", "__priority")


def classify_codes(sub: DataFrame, classifier: IndustryClassifier) -> DataFrame:
    """Industry of each distinct parsed code found in filings: code, industry."""
    codes = sub.select(industry_code("sic").alias("code")).where("code is not null").distinct()
    return classifier.classify(codes, "code").select("code", "industry")


def code_map(spark: SparkSession, classifier: IndustryClassifier,
             first: int = 0, last: int = 9999) -> DataFrame:
    """Lookup of every code from ``first`` to ``last``: code, industry, priority."""
    codes = spark.range(first, last + 1).select(F.col("id").cast("int").alias("code"))
    return classifier.classify(codes, "code", priority_col="priority").select("code", "industry", "priority")
