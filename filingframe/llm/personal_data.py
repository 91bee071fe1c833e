"""Finds and redacts personal data: e-mail and IP addresses, card and phone numbers.

Fixed formats with their checks always count. Wider patterns then propose
further, possibly overlapping spans, such as phone numbers without a country
code. Those that fail looser checks are dropped. Boosted trees judge the others by
their form and the words before them, and a threshold for each kind decides. The trees
learn from spans in a fixed format, rewritten into the wider forms where they stand.
The trees become plain SQL expressions, so a text is searched inside one row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingframe.llm.tables import settled

KINDS = ["email", "ip", "card", "phone"]
#: Share of redacted candidates that must look like real ones, by trees that did not learn from them.
PRECISION = 0.95
TREES = 8
TREE_DEPTH = 3
#: Places where a tree may split a feature.
CUTS = 31
_CONTEXT = 24

# Possessive repeats and the checks before a match keep the search linear in the
# text; they find the same leftmost matches as the plain patterns.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE_PATTERNS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}+ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]{{1,63}}+(?:(?: ?(?:\(dot\)|\[dot\]) ?|\.)[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ._-]?[0-9]{4}){2}[ ._-]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,5}){2,4}(?![0-9])",
}
#: What a text must hold for a pattern to be tried.
_NEEDS = {"email": "@", "phone": "+"}
_CLUES = {"email": r"(?i)mail|contact|@", "card": r"(?i)card|visa|credit|karte|tarjeta", "phone": r"(?i)tel|phone|call|fax|mobil|\+"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    size = F.length(_digits(match))
    if kind == "card":
        return size.between(12, 19) & F.when(size.between(12, 19), _passes_luhn(_digits(match)))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _may_be_real(span: Column, before: Column, after: Column, clue: Column) -> Column:
    """Whether nothing speaks against a candidate: its digits, a date, or a row of numbers that goes on beside it."""
    match, size = span["match"], F.length(_digits(span["match"]))
    date = match.rlike(r"^(?:(?:19|20)[0-9]{2}[ ./-][0-9]{2}[ ./-][0-9]{2}|[0-9]{2}[ ./-][0-9]{2}[ ./-](?:19|20)[0-9]{2})(?![0-9])")
    row = match.rlike("^[0-9]+(?: +[0-9]+)+$") & (before.rlike("[0-9] +$") | after.rlike("^ +[0-9]"))
    years = match.rlike("^[0-9]{4}(?: +[0-9]{4})+$")
    return (F.when(span["kind"] == KINDS.index("email"), match.rlike("[A-Za-z]{2}$"))
            .when(span["kind"] == KINDS.index("card"), _is_valid("card", match) & (clue | ~row))
            .otherwise(size.between(7, 15) & ~date & (clue | ~(row | years))))


def _rewritten(span: Column) -> Column:
    """A span in a fixed format, written in the forms that only the wide patterns find."""
    match = span["match"]
    name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
    addresses = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
                 for at, dot in ((" (at) ", " (dot) "), ("(at)", "."), ("[at]", "[dot]"), (" @ ", "."))]
    cards = [F.regexp_replace(_digits(match), "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in "._"]
    national = F.regexp_replace(match, r"^\+[0-9]{1,3}(?![0-9])[ .-]*", "")
    phones = [national, *[F.ltrim(F.regexp_replace(national, "[ ().-]+", mark), F.lit(mark)) for mark in "- ."]]
    found = lambda kind, texts: F.array_compact(F.array(*[F.when(text.rlike(f"^(?:{WIDE_PATTERNS[kind]})$"), text) for text in texts]))
    forms = (F.when(span["kind"] == KINDS.index("email"), found("email", addresses))
             .when(span["kind"] == KINDS.index("card"), found("card", cards))
             .when(span["kind"] == KINDS.index("phone"), found("phone", phones)).otherwise(F.array().cast("array<string>")))
    return F.transform(forms, lambda form: F.struct(span["start"].alias("start"), span["kind"].alias("kind"),
                                                    span["end"].alias("end"), form.alias("match")))


def _spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of the pattern's valid matches. The text between matches gives their places."""
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["before"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        item["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(item["match"].isNotNull() & valid(item["match"]),
                                                F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    tried = text.contains(_NEEDS[kind]) if kind in _NEEDS and pattern == BASE_PATTERNS[kind] else text.rlike(pattern)
    return F.when(tried, found).otherwise(empty)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))


def _features(span: Column, text: Column) -> dict[str, Column]:
    """What the trees see, and whether the span ``may_be_real``."""
    match = span["match"]
    before = F.substring(text, F.greatest(span["start"] - _CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(_CONTEXT)))
    after = F.substring(text, span["end"] + 1, F.lit(_CONTEXT))
    count = lambda letters: F.length(match) - F.length(F.translate(match, letters, ""))
    clue = F.coalesce(*[F.when(span["kind"] == KINDS.index(k), before.rlike(p)) for k, p in _CLUES.items()], F.lit(False)) | match.rlike(r"[(\[]at[)\]]")
    return {
        "kind": span["kind"], "length": F.length(match), "digits": count("0123456789"), "spaces": count(" "),
        "hyphens": count("-"), "dots": count("."), "brackets": count("()[]"),
        "longest": F.array_max(F.transform(F.split(match, "[^0-9]+"), lambda part: F.length(part))),
        "luhn": F.when(count("0123456789").between(12, 19), _passes_luhn(_digits(match))).otherwise(False),
        "clue": clue, "joined": before.rlike(r"[\p{L}0-9]$"), "may_be_real": _may_be_real(span, before, after, clue),
    }


@dataclass
class SpanModel:
    """The trees as functions of features, and each kind's least score.

    Of a kind without a least score, candidates count that have a clue.
    """

    trees: list[tuple[float, Callable[[Column], Column]]]
    thresholds: dict[int, float]

    def accepts(self, features: Column) -> Column:
        score = F.lit(0.0)
        for weight, tree in self.trees:
            score = score + weight * tree(features)
        judged = [F.when(features["kind"] == kind, score >= least) for kind, least in self.thresholds.items()]
        return (features["may_be_real"] == 1) & F.coalesce(*judged, features["clue"] == 1)


def _tree_expression(lines: list[str], cuts: list[tuple[str, float]]) -> Callable[[Column], Column]:
    """Turn one printed tree (conditions and predictions in order) into an expression."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        value = float(line.split(":")[1])
        return lambda features: F.lit(value)
    number, below = re.fullmatch(r"If \(feature (\d+) in \{([01])\.0\}\)", line).groups()
    name, limit = cuts[int(number)]
    first = _tree_expression(lines, cuts)
    lines.pop(0)
    second = _tree_expression(lines, cuts)
    low, high = (first, second) if below == "1" else (second, first)
    return lambda features: F.when(features[name] <= limit, low(features)).otherwise(high(features))


def _cut_points(counted: DataFrame, names: list[str]) -> list[tuple[str, float]]:
    """Values that split each feature: all of them, or those that deal all rows into parts of equal weight."""
    shares = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    found = counted.agg(*[F.struct(
        F.array_sort(F.collect_set(name)).alias("values"),
        F.array_distinct(F.percentile(name, shares, F.col("_weight").cast("long"))).alias("parts")).alias(name) for name in names]).first()
    return [(name, value) for name in names
            for value in (found[name]["parts"] if len(found[name]["values"]) > CUTS + 1 else found[name]["values"][:-1] or found[name]["values"])]


def _with_candidates(documents: DataFrame) -> DataFrame:
    """Add ``_base`` spans and the ``_wide`` ones that overlap none of them, with their features."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_spans(text, kind, pattern, lambda match, kind=kind: _is_valid(kind, match))
                      for kind, pattern in BASE_PATTERNS.items()])
    wide = F.concat(*[_spans(text, kind, pattern, lambda match: F.lit(True)) for kind, pattern in WIDE_PATTERNS.items()])
    rows = documents.withColumns({"_base": F.array_sort(base), "_wide": wide})
    return rows.withColumn("_wide", F.filter("_wide", lambda span: ~_overlaps(span, F.col("_base"))))


def _described(spans: Column) -> Column:
    text = F.coalesce("text", F.lit(""))
    return F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"),
        *[value.cast("double").alias(name) for name, value in _features(span, text).items()]))


def train(documents: DataFrame) -> SpanModel:
    """Learn what real spans look like from all texts.

    Spans in a fixed format, rewritten into the wider forms, are the examples.
    Candidates that cannot be real are the counter-examples. Candidates that may be
    real are neither, so a corpus full of them does not teach to leave them alone.
    Spans that look the same to the trees are counted, and learned as one row of
    that weight. The thresholds also follow from all spans: each half is scored by
    trees that learned from the other.
    """
    found = _with_candidates(documents.select("text").where(F.col("text").rlike("[0-9][ -]?[0-9]|@")))
    examples = F.flatten(F.transform("_base", _rewritten))
    spans = found.select(F.explode(F.concat(
        F.transform(_described(examples), lambda s: F.struct(s.alias("span"), F.lit(1.0).alias("_label"))),
        F.transform(F.filter(_described(F.col("_wide")), lambda s: s["may_be_real"] == 0),
                    lambda s: F.struct(s.alias("span"), F.lit(0.0).alias("_label")))))).select("col.*")
    rows = spans.select("span.*", "_label").withColumn("_half", F.pmod(F.xxhash64("start", "end"), F.lit(2)).cast("int"))
    names = [c for c in rows.columns if c not in ("start", "end", "may_be_real", "_label", "_half")]
    counted = settled(rows.groupBy(*names, "_label", "_half").agg(F.count(F.lit(1)).cast("double").alias("_weight"))
                      .repartitionByRange(*names, "_label", "_half").sortWithinPartitions(*names, "_label", "_half"))
    labels = {tuple(row) for row in counted.select("_half", "_label").distinct().collect()}
    if len({label for _, label in labels}) < 2:
        kinds = [int(row["kind"]) for row in counted.where("_label = 1").select("kind").distinct().collect()]
        return SpanModel([], dict.fromkeys(kinds, 0.0))
    # Each cut is a yes-or-no feature, as Spark takes the cuts of numbers from a sample of the rows.
    cuts = _cut_points(counted, names)
    described = {"ml_attr": {"attrs": {"binary": [{"idx": i} for i in range(len(cuts))]}, "num_attrs": len(cuts)}}
    features = array_to_vector(F.array(*[(F.col(name) <= value).cast("double") for name, value in cuts]))
    rows = counted.select("kind", "_label", "_half", "_weight", features.alias("_features", metadata=described))
    learner = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", maxIter=TREES, maxDepth=TREE_DEPTH, seed=7)
    model = learner.fit(rows)
    trees = []
    for weight, tree in zip(model.treeWeights, model.trees, strict=True):
        lines = [line for line in tree.toDebugString.splitlines()[1:] if line.strip()]
        trees.append((weight, _tree_expression(lines, cuts)))
    halves = []
    for half in (0, 1):
        others = {(1 - half, 0.0), (1 - half, 1.0)} <= labels
        judge = learner.fit(rows.where(F.col("_half") != half)) if others else model
        halves.append(judge.transform(rows.where(F.col("_half") == half)).select(
            "kind", "_label", "_weight", vector_to_array("rawPrediction")[1].alias("score")))
    scored = halves[0].unionByName(halves[1])
    steps = (scored.groupBy("kind", F.round("score", 2).alias("score"))
             .agg(F.sum(F.col("_label") * F.col("_weight")).alias("real"), F.sum("_weight").alias("all"))
             .orderBy("kind", F.desc("score")).collect())
    thresholds: dict[int, float] = {}
    totals: dict[int, tuple[float, float]] = {}
    for kind, score, real, count in steps:
        real, count = totals.get(kind, (0.0, 0.0))[0] + real, totals.get(kind, (0.0, 0.0))[1] + count
        totals[kind] = real, count
        if real >= PRECISION * count:
            thresholds[int(kind)] = max(score - 0.005, 0.0)
    return SpanModel(trees, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to the columns of ``documents``.

    Both are arrays of ``start``, ``kind`` (place in ``KINDS``) and ``end`` in
    characters, end exclusive, by start and kind. ``spans`` also has the
    candidates that the model accepts. Base spans of different kinds may
    overlap. A null or empty text has none. Columns of those names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("base_spans", "spans")]
    rows = _with_candidates(documents.select(*[f"`{c}`" for c in kept]))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].cast("int").alias("kind"), s["end"].alias("end")))
    added = F.filter(_described(F.col("_wide")), model.accepts)
    rows = rows.withColumns({"base_spans": plain(F.col("_base")), "_added": plain(added)})
    return rows.withColumn("spans", F.array_sort(F.concat("base_spans", "_added"))).select(
        *[F.col(f"`{c}`") for c in kept], "base_spans", "spans")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], span["end"]).alias("end"))
        overlaps = (F.size(done) > 0) & (span["start"] < F.try_element_at(done, F.lit(-1))["end"])
        return F.when(overlaps, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    merged = F.aggregate(spans, empty, merge)
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    edges = F.concat(F.array(F.struct(F.lit(0).alias("end"), F.lit("").alias("name"))), F.transform(
        merged, lambda s: F.struct(s["end"].alias("end"), F.get(names, s["kind"]).alias("name"))))
    starts = F.concat(F.transform(merged, lambda s: s["start"]), F.array(F.length(text)))
    parts = F.transform(F.arrays_zip(edges.alias("edge"), starts.alias("start")), lambda part: F.concat(
        part["edge"]["name"], F.substring(text, part["edge"]["end"] + 1, part["start"] - part["edge"]["end"])))
    return F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
