"""Hard negatives for contrastive training by Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it,
and its hard negatives are rows of other labels that score nearly as high. A
score is the inner product of whole numbers, so equal scores are exactly equal.

All vectors are dealt to blocks of bounded size. Each block keeps one list per
dimension, sorted by that component. For an anchor, the lists are read from the
end that its component's sign prefers, all to the same depth. Each row met is
scored at once from its whole vector. No row that is still unseen can score more
than the components at the present depth do together, so reading stops as soon
as this threshold is below the last score wanted.

Blocks of anchors meet blocks of vectors. A task carries each anchor's best rows
from one block to the next, which lets later blocks stop earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filingframe.llm.tables import settled

SCALE = 256
BLOCK_ROWS = 8192
ANCHORS_PER_BLOCK = 1024
#: Places of each list that are read first; each further step reads four times as deep.
FIRST_DEPTH = 32
#: Blocks of anchors whose best rows a task holds before it passes them on.
HELD_BLOCKS = 64

_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_LARGEST = (1 << 31) - 1
_FOUND = "anchor_id long, window_id long, vec_id long, score long"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Each component times 256, rounded down; beyond 32 bits the nearest 32-bit number."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -_LARGEST, _LARGEST).astype(np.int64)


def _smallest_type(numbers: np.ndarray) -> np.ndarray:
    most = int(np.abs(numbers).max(initial=0))
    return numbers.astype(np.int16 if most < 1 << 15 else np.int32)


def _index(block: pa.Table) -> pa.Table:
    """One row for a block of vectors: ids, labels, whole numbers and the sorted lists."""
    ids, labels = (block[c].to_numpy() for c in ("vec_id", "label"))
    matrix = _smallest_type(whole_numbers(_rows(block["embedding"].combine_chunks())))
    lists = np.argsort(matrix, axis=0, kind="stable").astype(np.int32)
    return pa.table({"block": block["block"][:1], "ids": [ids.tobytes()], "labels": [labels.tobytes()],
                     "matrix": [matrix.tobytes()], "lists": [lists.tobytes()]})


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def threshold_search(anchor: np.ndarray, matrix: np.ndarray, lists: np.ndarray, allowed: np.ndarray,
                     windows: np.ndarray, floors: np.ndarray, k: int) -> np.ndarray:
    """Score rows of a block until no unseen one can be among any window's first ``k``.

    A window holds scores whose hundredfold lies between two bounds. ``floors``
    are scores that a row must reach to count, from blocks searched before.
    Returns each row's score, and the lowest number for rows not seen or not ``allowed``.
    """
    count, dimensions = lists.shape
    scores = np.full(count, _LOWEST)
    seen, depth = np.zeros(count, dtype=bool), 0
    while depth < count:
        until = min(count, 4 * depth or FIRST_DEPTH)
        met = np.where(anchor > 0, lists[count - until : count - depth][::-1], lists[depth:until])
        new = np.zeros(count, dtype=bool)
        new[met.ravel()] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        new = new[allowed[new]]
        scores[new] = matrix[new] @ anchor
        if seen.all():
            break
        threshold = int(anchor @ matrix[met[-1], np.arange(dimensions)])
        best = np.sort(scores[scores > _LOWEST])
        first = np.searchsorted(100 * best, windows[:, 0])
        last = np.searchsorted(100 * best, windows[:, 1], side="right") - k
        kth = np.where(last >= first, best[np.maximum(last, 0)] if len(best) else _LOWEST, _LOWEST)
        if ((threshold < np.maximum(kth, floors)) | (100 * threshold < windows[:, 0])).all():
            break
        depth = until
    return scores


def _search(same_label: bool, k: int):
    """Find the first ``k`` rows of each anchor's windows among the blocks that a task gets."""
    def best_of(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    def found(held: dict[int, dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]]) -> pa.RecordBatch:
        rows = [(np.full(len(ids), anchor), np.full(len(ids), window), ids, scores)
                for best in held.values() for (anchor, window), (ids, scores) in best.items()]
        columns = zip(*rows, strict=True) if rows else [[np.zeros(0, dtype=np.int64)]] * 4
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns],
                                          names=["anchor_id", "window_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (np.frombuffer(batch[c][row].as_py(), dtype=np.int64) for c in ("ids", "labels"))
                lists = np.frombuffer(batch["lists"][row].as_py(), dtype=np.int32).reshape(len(ids), -1)
                matrix = np.frombuffer(data := batch["matrix"][row].as_py(), dtype=f"i{len(data) // lists.size}").reshape(lists.shape)
                group = batch["anchors"][row].values
                anchors = whole_numbers(_rows(group.field("embedding")))
                # Doubles hold every sum exactly below 2 ** 53 and multiply much faster.
                most = int(np.abs(matrix).max()) * int(np.abs(anchors).max()) * lists.shape[1]
                kind = np.float64 if most < 1 << 53 else np.int64
                matrix, anchors = matrix.astype(kind), anchors.astype(kind)
                best = held.setdefault(batch["part"][row].as_py(), {})
                for anchor, anchor_id, label, windows in zip(
                        anchors, *(group.field(c).to_pylist() for c in ("vec_id", "label", "windows")), strict=True):
                    bounds = np.array([(w["low"], w["high"]) for w in windows])
                    known = [best.get((anchor_id, w["id"]), (ids[:0], ids[:0])) for w in windows]
                    floors = np.array([scores[-1] if len(scores) == k else _LOWEST for _, scores in known])
                    allowed = (labels == label) == same_label
                    scores = threshold_search(anchor, matrix, lists, allowed & (ids != anchor_id), bounds, floors, k)
                    for window, (low, high), floor, own in zip(windows, bounds, floors, known, strict=True):
                        at = np.flatnonzero((scores > _LOWEST) & (scores >= floor) & (100 * scores >= low) & (100 * scores <= high))
                        if len(at):
                            best[anchor_id, window["id"]] = best_of(np.append(own[0], ids[at]), np.append(own[1], scores[at]))
            if len(held) > HELD_BLOCKS:
                yield found(held)
                held.clear()
        yield found(held)

    return search


def _first_rows(anchors: DataFrame, index: DataFrame, blocks: int, parts: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor's windows over all blocks, with their ``rank``."""
    dealt = (anchors.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).alias("part"))
             .agg(F.collect_list(F.struct("vec_id", "label", "embedding", "windows")).alias("anchors"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    # Spark underestimates packed and repeated vectors, and would send them all through the driver to broadcast them.
    found = dealt.hint("merge").join(index.hint("merge"), "block").drop("block").mapInArrow(_search(same_label, k), _FOUND)
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _window(window_id: Column, low: Column, high: Column) -> Column:
    return F.struct(window_id.cast("long").alias("id"), low.cast("long").alias("low"), high.cast("long").alias("high"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Find each anchor's positives and, for each of them, its hard negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses
    the anchors among its rows. Components count as whole numbers, see
    :func:`whole_numbers`. The positives are the anchor's first other rows of its
    label. A positive's negatives are the first rows of other labels whose scores
    lie between two percentages of the positive's score. Higher scores come first,
    ties by smaller ``vec_id``; the anchor's own id is never among the rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows take no part if their id or
    label is null, or if their vector is null, empty, of another length than most,
    or holds a null or non-finite number. Repeated rows count once. A positive
    without negatives gives no rows, nor does an empty table.
    """
    total = F.aggregate("embedding", F.lit(0.0), lambda sum_, x: sum_ + F.abs(x.cast("double")) * 1e-9)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(total < float("inf"), F.lit(False))
    sizes = (vectors.where(usable & (F.size("embedding") > 0)).groupBy(F.size("embedding"))
             .agg(F.count(F.lit(1)).alias("vectors"), F.count_if(is_anchor).alias("anchors"))
             .orderBy(F.desc("vectors"), F.size("embedding")).first())
    size, count, asked = sizes or (0, 0, 0)
    blocks, parts = count // BLOCK_ROWS + 1, asked // ANCHORS_PER_BLOCK + 1
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.where(usable & (F.size("embedding") == size)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast(kind), is_anchor.alias("is_anchor"))

    dealt = (rows.drop("is_anchor").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .repartition("block").dropDuplicates(["block", "vec_id", "label", "embedding"]))
    index = settled(dealt.groupBy("block").applyInArrow(_index, "block int, ids binary, labels binary, matrix binary, lists binary"))
    anchors = rows.where("is_anchor").drop("is_anchor").distinct()

    everything = F.array(_window(F.lit(0), F.lit(_LOWEST), F.lit(_HIGHEST)))
    nearest = settled(_first_rows(anchors.withColumn("windows", everything), index, blocks, parts, True, positives)
                      .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(_window(
        F.col("positive_id"), F.col("positive_score") * low_percent, F.col("positive_score") * high_percent)).alias("windows"))
    found = _first_rows(anchors.join(windows, "vec_id"), index, blocks, parts, False, negatives)
    return (found.withColumnRenamed("window_id", "positive_id").join(nearest, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
