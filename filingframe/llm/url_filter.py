"""URL filter: explicit host and path rules first, boosted trees for the rest.

The trees see lexical features only: lengths, depth, digit share, entropy,
parameter counts and how often URLs of the host's last label are blocked. They
learn from labelled URLs. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
TREES = 10
TREE_DEPTH = 4
_SUFFIX_WEIGHT = 20


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^(?:(?!://).)*+://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^(?:(?!://).)*+://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(url: Column) -> Column:
    return F.substring_index(url_host(url), ".", -1)


def _lexical_features(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    host, path, size = url_host(url), url_path(url), F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    count = lambda text, letters: F.length(text) - F.length(F.translate(text, letters, ""))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_labels": count(host, "."), "depth": count(path, "/"), "hyphens": count(host, "-"),
        "digit_share": count(url, "0123456789") / size, "host_digits": count(host, "0123456789"),
        "entropy": entropy, "parameters": F.when(query == "", 0).otherwise(count(query, "&") + 1),
        "fragment": url.contains("#").cast("int"), "suffix_length": F.length(_suffix(url)),
    }


@dataclass
class UrlModel:
    """Boosted trees with the block rates of host endings; no trees allow every URL."""

    rates: DataFrame | None
    overall: float
    trees: GBTClassificationModel | None

    def features(self, rows: DataFrame) -> DataFrame:
        columns = {f"_{name}": value.cast("double") for name, value in _lexical_features(F.col("url")).items()}
        columns["_suffix"] = _suffix(F.coalesce("url", F.lit("")))
        rows = rows.withColumns(columns).join(F.broadcast(self.rates), "_suffix", "left").drop("_suffix")
        names = [*(name for name in columns if name != "_suffix"), "_suffix_rate"]
        return VectorAssembler(inputCols=names, outputCol="_features").transform(rows.fillna(self.overall, ["_suffix_rate"])).drop(*names)


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> UrlModel:
    """Fit on labelled URLs (``url``, ``blocked`` 0 or 1), at most ``max_rows`` of them.

    If there are more distinct ones, the trees see those with the smallest hashes.
    The block rates of host endings are counted over all.
    """
    distinct = labelled.where("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").alias("blocked"))
    counts = distinct.groupBy(_suffix(F.col("url")).alias("suffix")).agg(F.count("*").alias("n"), F.sum("blocked").alias("blocked")).collect()
    overall = sum(r["blocked"] for r in counts) / max(1, sum(r["n"] for r in counts))
    rows = distinct.orderBy(F.xxhash64("url"), "url").limit(max_rows).persist()
    if rows.select("blocked").distinct().count() < 2:
        rows.unpersist()
        return UrlModel(None, overall, None)
    rates = labelled.sparkSession.createDataFrame(pa.table({
        "_suffix": [r["suffix"] for r in counts],
        "_suffix_rate": [(r["blocked"] + _SUFFIX_WEIGHT * overall) / (r["n"] + _SUFFIX_WEIGHT) for r in counts]}))
    model = UrlModel(rates, overall, None)
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=TREES, maxDepth=TREE_DEPTH, seed=7)
    prepared = model.features(rows).select("_features", F.col("blocked").cast("double").alias("_label"))
    model.trees = trees.fit(prepared.repartition(1))
    rows.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the columns of ``pages``.

    The longest fitting rule decides; where none fits, ``rule`` is null and the
    model decides. A null URL or one without ``://`` has an empty host and path.
    Columns of those names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    # One struct holds the caller's columns, so none clashes with those the model adds.
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in added]).alias("_row"), "url")
    rows = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.lit(False)
    if model.trees is not None:
        rows = model.trees.transform(model.features(rows))
        blocked = F.col(model.trees.getPredictionCol()) == 1
    verdict = F.coalesce("_rule.verdict", F.when(blocked, "block").otherwise("allow"))
    return rows.select("_row.*", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))


def labelled_by_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """URLs that a rule decides, labelled with its verdict."""
    rule = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    return pages.select("url", (rule["verdict"] == "block").cast("int").alias("blocked")).where("blocked is not null")
