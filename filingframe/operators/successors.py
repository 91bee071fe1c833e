"""Companies that went on under a new company id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions import real_date, strip_space
from filingframe.operators.industries import IndustryClassifier

MAX_GAP_DAYS = 365
#: Names are similar if their edit distance is at most the longer one's length divided by this.
LENGTH_PER_EDIT = 5


def _letters(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")


def _rare_pairs(entries: DataFrame) -> DataFrame:
    """The letter pairs of each name, of which any similar name must share one.

    One edit changes at most two letter pairs, so of a name's pairs in an order
    that all names follow, the first ``2 * edits + 1`` cannot all be lost. Rare
    pairs come first, which keeps the groups that share one small. A name may be
    similar to one up to a quarter longer, which counts for the edits.
    """
    padded = F.concat(F.lit("^"), F.col("letters"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("letters")), lambda i: F.substr(padded, i, F.lit(2)))
    rows = entries.select("side", "cik", "letters", F.posexplode(pairs).alias("at", "pair"))
    # A pair that a name repeats counts apart each time.
    repeat = F.row_number().over(Window.partitionBy("side", "cik", "pair").orderBy("at"))
    rows = rows.withColumn("pair", F.concat("pair", repeat.cast("string")))
    sizes = rows.groupBy("pair").agg(F.count(F.lit(1)).alias("names"))
    order = Window.partitionBy("side", "cik").orderBy("names", "pair")
    edits = F.floor(F.length("letters") / (LENGTH_PER_EDIT - 1))
    return (rows.join(sizes, "pair").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= 2 * edits + 1).select("side", "cik", "pair"))


def company_successors(registrations: DataFrame, classifier: IndustryClassifier) -> DataFrame:
    """Pairs of companies of which the second may carry on the first one's business.

    The second one's first register entry starts within a year after the first
    one's last entry ends, in the same city and industry and with a similar name.
    Candidates share the city, the industry and one rare letter pair of the name;
    their edit distance is then computed. Returns ``cik``, ``successor_cik``,
    ``name``, ``successor_name`` and ``distance``.
    """
    entry = F.struct("since", "entry_id", "until", "name", "sic", "cityba")
    ends = registrations.groupBy("cik").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))

    entries = classifier.classify(ends.select("cik", F.explode(F.array(
        F.struct(F.lit("old").alias("side"), "last.*"), F.struct(F.lit("new").alias("side"), "first.*"))).alias("entry"))
        .select("cik", "entry.*"), "sic", "industry").select(
            "side", "cik", "name", "industry", F.lower(strip_space("cityba")).alias("city"), _letters(F.col("name")).alias("letters"),
            real_date("since").alias("since"), real_date("until").alias("until"))
    entries = entries.where("letters <> '' and industry is not null and city is not null")
    keyed = entries.join(_rare_pairs(entries), ["side", "cik"])
    named = lambda side: keyed.where(F.col("side") == side).select(
        "city", "industry", "pair", *[F.col(c).alias(f"{side}_{c}") for c in ("cik", "name", "letters", "since", "until")])
    days = F.date_diff("new_since", "old_until")
    longer = F.greatest(F.length("old_letters"), F.length("new_letters"))
    most = F.floor(longer / LENGTH_PER_EDIT).cast("int")
    return (named("old").join(named("new"), ["city", "industry", "pair"])
            .where((F.col("old_cik") != F.col("new_cik")) & days.between(1, MAX_GAP_DAYS)
                   & (F.abs(F.length("old_letters") - F.length("new_letters")) <= most))
            .select("old_cik", "new_cik", "old_name", "new_name", "old_letters", "new_letters", most.alias("most")).distinct()
            .withColumn("distance", F.levenshtein("old_letters", "new_letters")).where("distance <= most")
            .select(F.col("old_cik").alias("cik"), F.col("new_cik").alias("successor_cik"), F.col("old_name").alias("name"),
                    F.col("new_name").alias("successor_name"), "distance"))
