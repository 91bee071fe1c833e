"""Near-duplicate documents: a multi-index Hamming join over MinHash signatures.

A document is the set of its five-word shingles. Two documents are linked when
their sets' Jaccard similarity is 0.75 or more.

1. Each set gets a signature of 80 MinHash values, cut to 16 bits each.
2. The signature is split into 16 chunks of 5 values. Two signatures that
   differ in at most 31 values have a chunk with at most one error. Leaving out
   each value of each chunk in turn enumerates those errors, so such a pair
   shares at least one of 80 keys.
3. Documents that share a key are candidates. In a small group all pairs are;
   in a large one each member meets the group's first member only.
4. Candidates are confirmed on their full shingle sets.
5. Members of large groups that are still in different components meet again
   by their rarest shingles. Similar sets must share one of these, so a passage
   that many documents quote brings no pairs together. Groups that still span
   different components after that are compared whole, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filingframe.llm.components import add_edges, connected_components
from filingframe.llm.tables import settled
from filingframe.llm.words import mix, shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CHUNKS = 16
CHUNK_VALUES = 5
#: Groups up to this size give all their pairs.
SMALL_GROUP = 8
#: Shingles that a block of sets holds on average when blocks are compared.
BLOCK_SHINGLES = 1 << 18

_FACTORS = mix(np.arange(1, CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_TERMS = mix(np.arange(1001, CHUNKS * CHUNK_VALUES + 1001, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in text_blocks(texts):
        shingles, offsets = shingle_hashes(*word_hashes(block), SHINGLE_WORDS)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            own = np.sort(shingles[start:end])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values per set; sets must not be empty."""
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    firsts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    values = np.empty((len(sets), len(_FACTORS)), dtype=np.uint32)
    for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS, strict=True)):
        values[:, i] = np.minimum.reduceat(low * factor + term, firsts)
    return mix(values.astype(np.uint64)).astype(np.uint16)


def _keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature: every chunk with each of its values left out."""
    chunks = signatures.reshape(len(signatures), CHUNKS, CHUNK_VALUES).astype(np.uint64)
    keys = []
    for left_out in range(CHUNK_VALUES):
        kept = np.delete(chunks, left_out, axis=2)
        packed = kept[..., 0] | kept[..., 1] << np.uint64(16) | kept[..., 2] << np.uint64(32) | kept[..., 3] << np.uint64(48)
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(left_out + 1)
        keys.append(mix(packed + mix(place)))
    return np.concatenate(keys, axis=1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            sets = list(shingle_sets(part["text"].to_pylist()))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            signatures: list[bytes | None] = [None] * len(sets)
            full = np.flatnonzero(sizes)
            if len(full):
                for i, own in zip(full, _minima([sets[i] for i in full]), strict=True):
                    signatures[i] = own.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["node"], pa.array(sizes), pa.array(signatures, type=pa.binary())],
                names=["doc_id", "node", "n_shingles", "signature"])


def _member_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint16)
        keys = _keys(signatures.reshape(batch.num_rows, -1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["node"].to_numpy(), keys.shape[1])), pa.array(keys.ravel())], names=["node", "key"])


def _write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            sets = [s.tobytes() for s in shingle_sets(part["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(sets, type=pa.binary())],
                                             names=["node", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch["a_shingles"], batch["b_shingles"], strict=True):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
            both = np.sort(np.concatenate([a, b]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= SIMILARITY_PERCENT * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _groups(members: DataFrame) -> DataFrame:
    """Members (``key``, ``node``) of keys that several nodes have, with the key's first node and size."""
    shared = members.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return settled(members.join(shared.hint("merge"), "key"))


def _candidates(groups: DataFrame) -> DataFrame:
    """All pairs of small groups, and each member of a large group with its first member."""
    to_first = groups.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    small = (groups.where(F.col("size").between(3, SMALL_GROUP) & (F.col("node") != F.col("first")))
             .groupBy("key").agg(F.sort_array(F.collect_list("node")).alias("nodes")))
    pairs = (small.select(F.posexplode("nodes").alias("at", "a"), "nodes")
             .select("a", F.explode(F.expr("slice(nodes, at + 2, size(nodes))")).alias("b")))
    return to_first.unionByName(pairs).where("a <> b").distinct()


def _open_members(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of large groups whose nodes are still in different components."""
    large = (groups.where(F.col("size") > SMALL_GROUP).select("key", "node").join(labels.hint("merge"), "node", "left")
             .select("key", "node", F.coalesce("label", "node").alias("label")))
    split = large.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return settled(large.join(split.select("key").hint("merge"), "key"))


def _remaining_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The links between different components of a group, found by comparing blocks of sets.

    Groups that share members are compared as one family. Its sets are dealt to
    blocks of bounded size, and each pair of blocks is one row of work.
    """
    to_first = members.groupBy("key").agg(F.min("node").alias("a"))
    families = connected_components(members.join(to_first, "key").select("a", F.col("node").alias("b")))
    components = members.groupBy("node").agg(F.min("label").alias("label"))
    sized = sets.join(families.withColumnRenamed("label", "family").hint("merge"), "node").join(components.hint("merge"), "node")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK_SHINGLES)).alias("blocks"))
    dealt = settled(sized.join(blocks.hint("merge"), "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
                    .groupBy("family", "blocks", "block").agg(F.collect_list(F.struct("node", "label", "shingles")).alias("sets")))
    # Each pair of blocks has a key of its own, so no family meets in one task.
    a = dealt.select("family", F.col("block").alias("a_block"), F.col("sets").alias("a_sets"),
                     F.explode(F.expr("sequence(block, blocks - 1)")).alias("b_block"))
    b = dealt.select("family", F.col("block").alias("b_block"), F.col("sets").alias("b_sets"),
                     F.explode(F.expr("sequence(0L, block)")).alias("a_block"))
    work = a.join(b.hint("merge"), ["family", "a_block", "b_block"])
    return settled(work.select("a_sets", "b_sets").mapInArrow(_compare_blocks, "a long, b long"))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def unpack(sets: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        nodes, labels, shingles = sets.values.flatten()
        return nodes.to_numpy(), labels.to_numpy(), [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in shingles]

    def table(sets: list[np.ndarray], shared: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(shared)), dtype=np.float32)
        for row, own in zip(out, sets, strict=True):
            at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
            row[at[shared[at] == own]] = 1
        return out

    for batch in batches:
        for a_sets, b_sets in zip(batch["a_sets"], batch["b_sets"], strict=True):
            (a_nodes, a_labels, a), (b_nodes, b_labels, b) = unpack(a_sets), unpack(b_sets)
            shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
            counts = np.zeros((len(a), len(b)))
            for start in range(0, len(shared), 4096):
                part = shared[start : start + 4096]
                counts += table(a, part) @ table(b, part).T
            union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - counts
            at_a, at_b = np.nonzero((100 * counts >= SIMILARITY_PERCENT * union) & (a_labels[:, None] != b_labels))
            yield pa.RecordBatch.from_arrays([pa.array(a_nodes[at_a]), pa.array(b_nodes[at_b])], names=["a", "b"])


def _rare_members(shingles: DataFrame) -> DataFrame:
    """Each node's rarest shingles, as many as similar sets need to share one of them.

    A set of n shingles and any similar one share at least ceil(0.75 n), so they
    meet within the first n - ceil(0.75 n) + 1 of an order that all sets follow.
    """
    exploded = shingles.mapInArrow(_explode_sets, "node long, key long, n_shingles long")
    counts = exploded.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    order = Window.partitionBy("node").orderBy("size", "key")
    needed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * SIMILARITY_PERCENT / 100) + 1
    return (exploded.join(counts.hint("merge"), "key").withColumn("place", F.row_number().over(order))
            .where((F.col("place") <= needed) & (F.col("size") > 1)).select("key", "node"))


def _explode_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, shingles in zip(batch["node"].to_pylist(), batch["shingles"], strict=True):
            keys = np.frombuffer(shingles.as_buffer(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), node, dtype=np.int64)), pa.array(keys),
                 pa.array(np.full(len(keys), len(keys), dtype=np.int64))], names=["node", "key", "n_shingles"])


def _sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingle sets of the given nodes, each once."""
    found = texts.join(nodes.select("node").distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"])
    return settled(found.select("node", "text").mapInArrow(_write_sets, "node long, shingles binary"))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_shingles"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_shingles"))
    return settled(pairs.join(a.hint("merge"), "a").join(b.hint("merge"), "b").mapInArrow(_confirm, "a long, b long"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Assign each document to its group of near duplicates.

    Returns one row per input row: ``doc_id``, ``node`` (a hash of the text),
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links reach)
    and ``kept`` (whether that is the row's own). A text without words, empty or
    null has no shingles, is linked with nothing and is kept. A null ``doc_id``
    is never a component's id unless all its rows have none, and is then kept.
    Rows that repeat a ``doc_id`` share the answer of their own text. An empty
    table gives no rows.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("node"))
    signed = settled(texts.mapInArrow(_sign, "doc_id long, node long, n_shingles long, signature binary"))
    members = (signed.where("n_shingles > 0").groupBy("node").agg(F.min("signature").alias("signature"))
               .mapInArrow(_member_rows, "node long, key long"))
    groups = _groups(members)
    pairs = settled(_candidates(groups))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    labels = connected_components(_links(pairs, _sets_of(texts, nodes)))

    open_members = _open_members(groups, labels)
    if open_members.take(1):
        sets = _sets_of(texts, open_members)
        rare = _groups(_rare_members(sets))
        labels = add_edges(labels, _links(_candidates(rare), sets))
        left = _open_members(rare, labels)
        if left.take(1):
            labels = add_edges(labels, _remaining_links(left, sets))

    smallest = (signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                .join(labels.hint("merge"), "node", "left").withColumn("label", F.coalesce("label", "node")))
    components = smallest.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    answers = smallest.join(components.hint("merge"), "label").select("node", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (signed.drop("signature").join(answers.hint("merge"), "node", "left")
            .select("doc_id", "node", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays; of rows that repeat its id and
    text, one. Documents without words all stay.
    """
    groups = near_duplicate_groups(documents).where("kept")
    with_words = groups.where("n_shingles > 0").groupBy("component_id").agg(F.min("node").alias("node"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("node"), "text")
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    kept = (rows.where(~wordless).join(with_words.hint("merge"), F.col("doc_id").eqNullSafe(F.col("component_id"))
                                       & (rows["node"] == with_words["node"]), "left_semi")
            .dropDuplicates(["doc_id", "node"]))
    return kept.unionByName(rows.where(wordless)).select("row.*")
