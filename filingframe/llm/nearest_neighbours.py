"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the space again and again by the plane between two random
sample vectors. A query searches all trees through one priority queue: the side
it lies on first, then the sides whose planes are nearest to it. The vectors of
the leaves it reaches are ranked by their exact distance.

The planes come from a bounded sample; every vector is then put into its leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filingframe.llm.tables import settled

TREES = 10
#: Sample vectors in a leaf at most.
LEAF_SIZE = 256
#: Rows in the leaves that a query reaches over all trees, as a share of all
#: vectors. Vectors without any clusters need this much for a recall of 0.9.
SEARCHED_SHARE = 0.8
MAX_SAMPLE_ROWS = 100_000
#: Vectors that one task puts into leaves, so that a leaf's blocks are few.
BLOCK_ROWS = 8192
#: Near vectors that a task holds before it keeps each query's nearest only.
HELD_ROWS = 2_000_000
#: Distances that are worked out at once.
_PRODUCTS = 1 << 22


@dataclass
class Forest:
    """Planes of all trees. A child below zero is a leaf, numbered from -1 down."""

    normals: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, sample: np.ndarray, random: np.random.Generator) -> int:
        if len(sample) > LEAF_SIZE:
            for _ in range(5):
                a, b = sample[random.choice(len(sample), 2, replace=False)]
                normal = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                sides = sample @ normal
                offset = float(np.median(sides))
                high = sides > offset
                if 0 < high.sum() < len(sample):
                    node = len(self.normals)
                    self.normals.append(normal)
                    self.offsets.append(offset)
                    self.children.append([0, 0])
                    self.children[node] = [self.grow(sample[~high], random), self.grow(sample[high], random)]
                    return node
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.repeat(np.array([self.roots]), len(vectors), axis=0)
        if self.normals:
            normals, offsets, children = np.array(self.normals), np.array(self.offsets), np.array(self.children)
            while len(open_ := np.argwhere(out >= 0)):
                for part in np.array_split(open_, len(open_) // 20_000 + 1):
                    row, tree = part.T
                    node = out[row, tree]
                    high = np.einsum("ij,ij->i", vectors[row], normals[node]) > offsets[node]
                    out[row, tree] = children[node, high.astype(int)]
        return out

    def search(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """The leaves each query reaches, nearest sides first."""
        margins = vectors @ np.array(self.normals).T - np.array(self.offsets) if self.normals else np.zeros((len(vectors), 0))
        most = int(np.ceil(SEARCHED_SHARE * self.leaves / max(len(self.roots), 1)))
        for own in margins:
            queue = [(-np.inf, root) for root in self.roots]
            found: list[int] = []
            while queue and len(found) < max(most, len(self.roots)):
                cost, node = heapq.heappop(queue)
                while node >= 0:
                    high = int(own[node] > 0)
                    heapq.heappush(queue, (max(cost, abs(own[node])), self.children[node][1 - high]))
                    node = self.children[node][high]
                found.append(node)
            yield found


def fit(sample: np.ndarray) -> Forest:
    forest, random = Forest(), np.random.default_rng(7)
    forest.roots = [forest.grow(sample, random) for _ in range(TREES)]
    return forest


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def closest(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """At least the ``k`` nearest vectors of each query, ties included: places of both and the distance.

    A product of matrices rules out most vectors. Distances are then worked out
    from the vectors' differences, so rounding in the product changes nothing.
    """
    scale = max(np.abs(queries).max(), np.abs(vectors).max())
    scaled = vectors / scale
    squares = (scaled**2).sum(axis=1)
    step = _PRODUCTS // len(vectors) + 1
    for start in range(0, len(queries), step):
        some = queries[start : start + step] / scale
        own = (some**2).sum(axis=1)
        near = own[:, None] + squares - 2 * (some @ scaled.T)
        last = np.partition(near, k - 1, axis=1)[:, k - 1] if len(vectors) > k else np.full(len(some), np.inf)
        rounding = 32 * (vectors.shape[1] + 8) * np.finfo(np.float64).eps * (own + squares.max())
        query, vector = np.nonzero(near <= (last + rounding)[:, None])
        yield query + start, vector, np.sqrt(((vectors[vector] - queries[query + start]) ** 2).sum(axis=1))


def first_of_each(keys: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` lowest scores of each key, ties by id; an id counts once."""
    order = np.lexsort((scores, ids, keys))
    keys, ids, scores = keys[order], ids[order], scores[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
    keys, ids, scores = keys[new], ids[new], scores[new]
    order = np.lexsort((ids, scores, keys))
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    place = np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))
    order = order[place < k]
    return keys[order], ids[order], scores[order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, max_sample_rows: int = MAX_SAMPLE_ROWS) -> DataFrame:
    """Find each query's ``k`` nearest vectors by Euclidean distance.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a query's own id
    is not among its neighbours. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the distance), ties by the smaller ``vec_id``.

    Rows with a null id take no part, nor do vectors that are null, zero, of
    another length than most, or hold null or non-finite numbers. Rows that
    repeat an id and vector count once. Equal vectors are searched once, and
    only their first ``k + 1`` ids can be among the nearest.
    """
    number = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    usable = F.col("vec_id").isNotNull() & F.coalesce((number > 0) & (number < float("inf")), F.lit(False))
    sizes = vectors.where(usable).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kept = usable & (F.size("embedding") == (sizes["size"] if sizes else 0))
    kind = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    columns = ["vec_id", F.col("embedding").cast(f"array<{kind}>").alias("embedding")]
    rows = vectors.where(kept).select(*columns).withColumn("key", F.xxhash64("embedding"))
    asked = queries.where(kept).select(*columns).withColumn("key", F.xxhash64("embedding"))

    first_ids = Window.partitionBy("key").orderBy("vec_id")
    distinct = settled(rows.dropDuplicates(["key", "vec_id"]).withColumn("place", F.row_number().over(first_ids))
                       .where(F.col("place") <= k + 1).drop("place"))
    sample = distinct.orderBy(F.xxhash64("key", "vec_id")).limit(max_sample_rows).select(F.col("embedding").cast("array<float>"))
    sampled = _matrix(sample.toArrow()["embedding"].combine_chunks()) if sizes else np.zeros((0, 1))
    forest = distinct.sparkSession.sparkContext.broadcast(fit(sampled))

    def pieces(leaves: np.ndarray, rows: np.ndarray, ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        """One row for each leaf, with the ids and vectors of the rows in it."""
        order = np.argsort(leaves, kind="stable")
        edges = np.flatnonzero(np.diff(leaves[order], prepend=1))
        members = np.split(rows[order], edges[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(leaves[order][edges]), pa.array([ids[m].tobytes() for m in members], pa.binary()),
             pa.array([matrix[m].tobytes() for m in members], pa.binary())], names=["leaf", "ids", "matrix"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # Spark's batches hold about as many rows as a task does
            matrix = _matrix(batch["embedding"])
            leaves = forest.value.leaves_of(matrix)
            yield pieces(leaves.ravel(), np.repeat(np.arange(len(leaves)), TREES), batch["vec_id"].to_numpy(), matrix)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["embedding"])
            found = list(forest.value.search(matrix))
            leaves = np.array([leaf for f in found for leaf in f], dtype=np.int64)
            yield pieces(leaves, np.repeat(np.arange(len(found)), [len(f) for f in found]), batch["key"].to_numpy(), matrix)

    def joined(group: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        """Ids and vectors of all pieces of a group."""
        ids, matrix = (b"".join(group.values.field(name).to_pylist()) for name in ("ids", "matrix"))
        ids = np.frombuffer(ids, dtype=np.int64)
        return ids, np.frombuffer(matrix, dtype=np.float32 if kind == "float" else np.float64).reshape(len(ids), -1).astype(np.float64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of all leaves that this task sees, per query."""
        held, size = [], 0
        for batch in batches:
            for group, block in zip(batch["queries"], batch["vectors"], strict=True):
                (keys, from_), (ids, to) = joined(group), joined(block)
                for query, vector, distance in closest(from_, to, k + 1):
                    held.append((keys[query], ids[vector], distance))
                    size += len(query)
                if size > HELD_ROWS:
                    held = [first_of_each(*map(np.concatenate, zip(*held, strict=True)), k + 1)]
                    size = len(held[0][0])
                    if size > HELD_ROWS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=["key", "vec_id", "score"])
                        held, size = [], 0
        if held:
            held = first_of_each(*map(np.concatenate, zip(*held, strict=True)), k + 1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["key", "vec_id", "score"])

    def grouped(rows: DataFrame, parts: int, name: str) -> DataFrame:
        """The pieces of each leaf together, in as many parts as keep a group small."""
        return (rows.groupBy("leaf", F.pmod(F.xxhash64("ids"), F.lit(parts)).alias("part"))
                .agg(F.collect_list(F.struct("ids", "matrix")).alias(name)).drop("part"))

    count = distinct.count()
    tasks, parts = count // BLOCK_ROWS + 1, count * TREES // max(forest.value.leaves, 1) // BLOCK_ROWS + 1
    piece = "leaf long, ids binary, matrix binary"
    blocks = grouped(distinct.select("vec_id", "embedding").repartition(tasks).mapInArrow(index, piece), parts, "vectors")
    wanted = grouped(asked.dropDuplicates(["key"]).select("key", "embedding").repartition(tasks).mapInArrow(search, piece), parts, "queries")
    # Spark underestimates packed and repeated vectors, and would send them all through the driver to broadcast them.
    candidates = wanted.hint("merge").join(blocks.hint("merge"), "leaf").select("queries", "vectors").mapInArrow(
        rank, "key long, vec_id long, score double")
    best = Window.partitionBy("key").orderBy("score", "vec_id")
    found = (candidates.groupBy("key", "vec_id").agg(F.min("score").alias("score"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "key").distinct().join(found, "key").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
