"""Removes long byte strings that occur more than once in a collection of texts.

Every byte covered by a 200-byte string that also starts anywhere else goes.

1. The anchor of a 200-byte string is the 32-byte string in it with the smallest
   hash, the leftmost if several are equal. Equal strings have equal anchors at
   the same place.
2. A string reaches at least 84 bytes to the left or to the right of its anchor.
   The strings of an anchor thus fall into two groups at most, by the text that
   they all share. Groups of one rule out most text.
3. Places of a group whose wider surroundings are equal lie inside longer
   copies, which are thereby known. One example of each different surrounding
   goes on.
4. Small groups go to shards. Each shard sorts its suffixes by Larsson-Sadakane
   refinement: suffixes with equal beginnings are split by the ranks of what
   follows, doubling the compared length, until they agree on 200 bytes.
5. Groups too large for one shard are split by longer common text, and steps 3
   and 4 repeat. After seven splits the common text is the whole 200-byte string,
   so no group stays large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm.tables import settled
from filingframe.llm.words import mix, text_sums

LENGTH = 200
ANCHOR = 32
_WINDOW = LENGTH - ANCHOR + 1
#: Bytes that a shard sorts at once, on average; few enough for the processor's cache.
SHARD_BYTES = 1 << 18
#: Different surroundings in a group that one shard may sort.
LARGE_GROUP = 1000
#: A group's strings start at most this far apart, counted from the anchor.
SPREAD = (LENGTH - ANCHOR) // 2
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACE = np.uint64(0xFFFFFFFF)


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each run of ``width`` values, from running minima of blocks in both directions."""
    size = -(-(len(values) + width) // width) * width
    padded = np.full(size, _NONE)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values)], forward[width - 1 : width - 1 + len(values)])


def find_anchors(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The groups that the anchors of some texts join, two for each anchor at most.

    ``low`` is where the group's first string starts, counted from the anchor at
    ``at``. ``key`` is the hash of what all its strings share, and ``region`` that of
    all the text they cover, from ``start`` to ``end``. ``text`` numbers the texts.
    """
    data = np.frombuffer(b"".join(texts) + bytes(ANCHOR), dtype=np.uint8)
    sums, inverse = text_sums(data)
    count = len(data) - ANCHOR
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR])[:count] * inverse[:count])
    # The place settles which of several equal hashes counts: always the leftmost.
    ranked = hashes & ~_PLACE | np.arange(count, dtype=np.uint64)
    ends = np.cumsum([len(text) for text in texts])
    whole = np.ones(count, dtype=bool)
    for text, end in zip(texts, ends, strict=True):
        ranked[max(end - len(text), end - ANCHOR + 1) : end] = _NONE
        whole[max(end - len(text), end - LENGTH + 1) : end] = False
    strings = np.flatnonzero(whole)
    anchors = (_lowest_ahead(ranked, _WINDOW)[strings] & _PLACE).astype(np.int64)
    # Strings with the same anchor stand side by side.
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    anchors, first, last = anchors[new], strings[new], strings[np.append(new[1:], len(strings))[: len(new)] - 1]
    owners = np.searchsorted(ends, anchors, side="right")
    begins = np.concatenate([[0], ends])[owners]

    def stretch(starts: np.ndarray, stops: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
        return mix((sums[stops] - sums[starts]) * inverse[starts] + np.asarray(salt).astype(np.uint64)).view(np.int64)

    parts = []
    for low, high in ((-2 * SPREAD, -SPREAD - 1), (-SPREAD, 0)):
        starts, final = np.maximum(first, anchors + low), np.minimum(last, anchors + high)
        some = starts <= final
        at, text, begin, starts, stops = anchors[some], owners[some], begins[some], starts[some], final[some] + LENGTH
        parts.append({
            "key": stretch(at + low + SPREAD, at + low + LENGTH, -low), "region": stretch(starts, stops, (stops - starts) * LENGTH * 2 + at - starts),
            "text": text, "at": at - begin, "low": np.full(len(at), low), "start": starts - begin, "end": stops - begin})
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as bytes, about half a megabyte at a time, with the first one's number."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        block.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size > 1 << 19:
            yield first, block
            first, block, size = i + 1, [], 0
    if block:
        yield first, block


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for first, block in _blocks(batch["text"].to_pylist()):
            found = find_anchors(block)
            places = [pa.array(found[name].astype(np.int32)) for name in ("at", "low", "start", "end")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["key"]), pa.array(found["region"]), pa.array(nodes[first + found["text"]]), *places],
                names=["key", "region", "node", "at", "low", "start", "end"])


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, text, wanted in zip(batch["node"].to_pylist(), batch["text"].to_pylist(), batch["regions"], strict=True):
            data, fields = text.encode("utf-8", "surrogatepass"), wanted.values
            names = ["key", "variants", "at", "low", "start", "end"]
            regions = [data[start:end] for start, end in zip(fields.field("start").to_pylist(), fields.field("end").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*map(fields.field, names), pa.array([node] * len(regions), pa.int64()), pa.array(regions, pa.binary())],
                names=[*names, "node", "bytes"])


def prefix_ranks(data: np.ndarray, length: int, wanted: np.ndarray) -> np.ndarray:
    """Rank the suffixes of ``data`` that start at ``wanted`` places by their first ``length`` bytes.

    Equal beginnings share a rank, and ranks rise in sorted order. Only groups of
    several suffixes are refined, and of these only suffixes whose rank a wanted
    one still takes. Bytes past the end count as zeros.
    """
    steps, taken = [], [np.bincount(wanted, minlength=len(data)).astype(bool)]
    while 8 + sum(steps) < length:
        steps.append(min(8 + sum(steps), length - 8 - sum(steps)))
    for step in reversed(steps[1:]):
        taken.append(taken[-1].copy())
        taken[-1][step:] |= taken[-2][:-step]
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + len(data)]
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.zeros(len(data) + length, dtype=np.int64)
    ranks[len(data) :] = -1
    same = np.concatenate([[False], keys[1:] == keys[:-1]])
    ranks[order] = np.maximum.accumulate(np.where(same, 0, np.arange(len(data))))
    unsorted = order[same | np.concatenate([same[1:], [False]])]
    for step in steps:
        unsorted = unsorted[taken.pop()[unsorted]]
        if not len(unsorted):
            break
        own, following = ranks[unsorted], ranks[unsorted + step]
        within = np.argsort(own << 32 | (following + 1))
        unsorted, own, following = unsorted[within], own[within], following[within]
        new_group = np.concatenate([[True], own[1:] != own[:-1]])
        new_part = new_group | np.concatenate([[True], following[1:] != following[:-1]])
        at = np.arange(len(unsorted))
        group_start = np.maximum.accumulate(np.where(new_group, at, 0))
        part_start = np.maximum.accumulate(np.where(new_part, at, 0))
        ranks[unsorted] = own + part_start - group_start
        unsorted = unsorted[~new_part | np.concatenate([~new_part[1:], [False]])]
    return ranks[wanted]


def _repeated_runs(shard: pa.Table) -> pa.Table:
    """Runs of a shard's long strings that start at two places or more."""
    regions = shard["bytes"].to_pylist()
    sizes = np.array([len(r) for r in regions])
    windows = np.maximum(sizes - LENGTH + 1, 0)
    owners = np.repeat(np.arange(len(regions)), windows)
    inner = np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)
    ranks = prefix_ranks(np.frombuffer(b"".join(regions), dtype=np.uint8), LENGTH, np.repeat(np.cumsum(sizes) - sizes, windows) + inner)
    nodes, numbers = np.unique(shard["node"].to_numpy(), return_inverse=True)
    places = numbers[owners] << 32 | (shard["start"].to_numpy()[owners] + inner)
    order = np.argsort(ranks)
    ranks, places = ranks[order], places[order]
    groups = np.flatnonzero(np.diff(ranks, prepend=-1))
    if len(groups):
        repeated = np.minimum.reduceat(places, groups) != np.maximum.reduceat(places, groups)
        places = np.unique(places[np.repeat(repeated, np.diff(groups, append=len(ranks)))])
    # Places in different texts are always further apart than a string is long.
    first = np.diff(places, prepend=-LENGTH - 1) > LENGTH
    last = np.concatenate([first[1:], [True]])[: len(places)]
    offsets = places & 0xFFFFFFFF
    return pa.table({"node": nodes[places[first] >> 32], "start": offsets[first], "end": offsets[last] + LENGTH})


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest, removed, spans = [], [], []
        for text, copied, runs in zip(batch["text"].to_pylist(), batch["copied"].to_pylist(), batch["runs"].to_pylist(), strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            merged: list[list[int]] = []
            for run in [{"start": 0, "end": len(data)}] if copied and len(data) >= LENGTH else sorted(runs or [], key=lambda r: r["start"]):
                if merged and run["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], run["end"])
                else:
                    merged.append([run["start"], run["end"]])
            edges = [0, *(edge for run in merged for edge in run), len(data)]
            rest.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(sum(end - start for start, end in merged))
            spans.append(len(merged))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(r) + n for r, n in zip(rest, removed, strict=True)], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(rest, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _compare_regions(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of text that whole equal regions repeat, and one example of each region of groups that have several."""
    kept = [c for c in members.columns if c not in ("key", "region")]
    regions = settled(members.groupBy("key", "region").agg(
        F.min(F.struct("node", "at", *[c for c in kept if c not in ("node", "at")])).alias("first"),
        F.max(F.struct("node", "at")).alias("last")))
    copied = regions.where("first.node <> last.node or first.at <> last.at").select("key", "region")
    groups = regions.groupBy("key").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    return (members.join(copied, ["key", "region"]).select("node", "start", "end"),
            regions.join(groups, "key").select("key", "variants", "first.*"))


def _split_groups(examples: DataFrame, spread: int) -> DataFrame:
    """Deal each large group's examples to smaller ones, whose strings start at most ``spread // 2`` apart."""
    half = spread // 2
    rows = examples.withColumn("begin", F.col("start")).withColumn("low", F.explode(F.array("low", F.col("low") + spread - half)))
    first = F.col("at") + F.col("low")
    part = lambda start, end: F.substring("bytes", start - F.col("begin") + 1, end - start)
    rows = rows.where((first + half >= F.col("begin")) & (first + LENGTH <= F.col("end")))
    rows = rows.withColumns({"start": F.greatest(first, "begin"), "end": F.least(first + half + LENGTH, "end"),
                             "key": F.xxhash64("key", "low", part(first + half, first + LENGTH))})
    rows = rows.withColumn("bytes", part(F.col("start"), F.col("end")))
    region = F.xxhash64("bytes", F.col("at") - F.col("start"))
    return settled(rows.select("key", region.alias("region"), "node", "at", "low", "start", "end", "bytes"))


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Cut every repeated 200-byte string out of all texts.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining UTF-8 bytes, which may
    cut a character). Strings are judged on the input, and overlapping copies
    count. Equal texts of 200 bytes or more are removed whole. Null, empty and
    shorter texts stay as they are.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("node"))
    long_texts = texts.where(F.octet_length("text") >= LENGTH).select("node", "text")
    anchors = long_texts.mapInArrow(_anchor_rows, "key long, region long, node long, at int, low int, start int, end int")
    place = F.xxhash64("node", "at")
    shared = anchors.groupBy("key").agg(F.min(place).alias("low_place"), F.max(place).alias("high_place")).where("low_place <> high_place")
    runs, examples = _compare_regions(settled(anchors.join(shared.select("key"), "key")))
    wanted = examples.groupBy("node").agg(F.collect_list(F.struct("key", "variants", "at", "low", "start", "end")).alias("regions"))
    examples = settled(long_texts.join(wanted, "node").dropDuplicates(["node"]).select("node", "text", "regions").mapInArrow(
        _cut_regions, "key long, variants long, at int, low int, start int, end int, node long, bytes binary"))

    columns, spread = ["key", "node", "start", "bytes"], SPREAD
    small, large = examples.where(F.col("variants") <= LARGE_GROUP).select(columns), examples.where(F.col("variants") > LARGE_GROUP)
    while large.take(1):
        more_runs, examples = _compare_regions(_split_groups(large, spread))
        runs, examples, spread = runs.unionByName(more_runs), settled(examples), spread // 2
        small = small.unionByName(examples.where(F.col("variants") <= LARGE_GROUP).select(columns))
        large = examples.where(F.col("variants") > LARGE_GROUP)

    size = small.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.col("key"), F.lit(size // SHARD_BYTES + 1))
    sorted_runs = small.withColumn("shard", shard).groupBy("shard").applyInArrow(_repeated_runs, "node long, start long, end long")
    runs = (runs.selectExpr("node", "cast(start as long) start", "cast(end as long) end").unionByName(sorted_runs)
            .groupBy("node").agg(F.collect_set(F.struct("start", "end")).alias("runs")))
    copied = texts.groupBy("node").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    found = settled(runs.join(copied, "node", "full").select("node", "runs", F.col("copies").isNotNull().alias("copied")))
    return texts.join(found, "node", "left").select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "runs").mapInArrow(
        _keep_rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
