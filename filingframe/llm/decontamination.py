"""Finds benchmark items inside documents, also when some words were changed.

Texts are compared as lower-cased words of letters and digits. A document leaks
an item if some stretch of it is within one word edit per five item words. Items
of fewer than five words must stand there unchanged.

An item is cut into one piece more than the edits it may have. Each edit spoils
at most one piece, so every copy holds a piece unchanged, and looking up the
pieces misses none. An edit also spoils at most two word pairs, so a stretch with
too few word pairs of any item is passed over. The others are confirmed by their
exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from filingframe.llm.words import LETTERS, mix, text_blocks, word_hashes

WORDS_PER_EDIT = 5
#: Items that one pass over the documents looks for. More items take more passes.
ITEMS_PER_PASS = 100_000
_HASH_BITS = 24
#: Places compared at a time, which bounds the memory.
_BATCH = 1 << 20

LEAKS = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("word", IntegerType(), False),
    StructField("edits", IntegerType(), False)]), False)


def _words(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in text_blocks((text or "").lower() for text in texts):
        yield word_hashes(block, LETTERS)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words along the first axis."""
    count = max(0, len(words) - size + 1)
    runs = words[:count]
    for i in range(1, size):
        runs = runs * np.uint64(3) + words[i : i + count]
    return runs * np.uint64(0x9E3779B97F4A7C15)


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _HASH_BITS)


def fewest_edits(items: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word edits between each row's item and the most similar part of its stretch, and where that part starts."""
    columns = np.arange(stretches.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(columns)), dtype=np.int32)
    # From the last word to the first, so that the final row tells the starts.
    backwards = np.ascontiguousarray(stretches[:, ::-1])
    for word in items.T[::-1]:
        change = row + 1
        np.minimum(change[:, 1:], row[:, :-1] + (backwards != word[:, None]), out=change[:, 1:])
        row = np.minimum.accumulate(change - columns, axis=1) + columns
    return row.min(axis=1), row[:, ::-1].argmin(axis=1)


class ItemIndex:
    """Items by length, and their pieces by size with the item and the place of each."""

    def __init__(self, ids: list[int | None], items: list[np.ndarray]) -> None:
        self.ids = ids
        self.lengths = np.array([len(item) for item in items], dtype=np.int64)
        self.rows = np.zeros(len(items), dtype=np.int64)
        self.items: dict[int, np.ndarray] = {}
        self.known_pairs = np.zeros(1 << _HASH_BITS, dtype=bool)
        self.known_pieces = np.zeros(1 << _HASH_BITS, dtype=bool)
        pieces: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            members = np.flatnonzero(self.lengths == length)
            self.rows[members] = np.arange(len(members))
            self.items[length] = np.stack([items[i] for i in members])
            self.known_pairs[_short(_runs(self.items[length].T, 2))] = True
            count = length // WORDS_PER_EDIT + 1
            size = length // count
            keys = _runs(self.items[length].T, size)[::size][:count]
            self.known_pieces[_short(keys)] = True
            pieces.setdefault(size, []).append(
                (keys.ravel(), np.tile(members, count), np.repeat(np.arange(count) * size, len(members))))
        self.pieces = {}
        for size, parts in pieces.items():
            keys, members, places = (np.concatenate(part) for part in zip(*parts, strict=True))
            order = np.argsort(keys)
            self.pieces[size] = keys[order], members[order], places[order]

    def _shared_pieces(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words where a piece of an item begins, with the item and the piece's place in it."""
        for size, (keys, members, places) in self.pieces.items():
            runs = _runs(words, size)
            at = np.flatnonzero(self.known_pieces[_short(runs)])
            low = np.searchsorted(keys, runs[at])
            counts = np.searchsorted(keys, runs[at], side="right") - low
            totals = np.cumsum(counts)
            cuts = np.searchsorted(totals, np.arange(_BATCH, counts.sum(), _BATCH))
            for part in np.split(np.arange(len(at)), cuts):
                own = counts[part]
                entry = np.repeat(low[part] - np.cumsum(own) + own, own) + np.arange(own.sum())
                yield np.repeat(at[part], own), members[entry], places[entry]

    def find(self, words: np.ndarray, offsets: np.ndarray) -> list[dict[int, tuple[int, int]]]:
        """For each text, its leaked items with the word where the closest copy starts and its edits."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in offsets[:-1]]
        known = np.concatenate([[0], np.cumsum(self.known_pairs[_short(_runs(words, 2))]), [0]])
        for at, members, places in self._shared_pieces(words):
            texts = np.searchsorted(offsets, at, side="right") - 1
            lengths = self.lengths[members]
            allowed = lengths // WORDS_PER_EDIT
            # Neighbouring starts are confirmed together.
            first = (at - places) // (allowed + 1) * (allowed + 1) - allowed
            begin = np.maximum(first, offsets[texts])
            end = np.minimum(first + lengths + 3 * allowed, offsets[texts + 1])
            possible = known[end - 1] - known[begin] >= lengths - 1 - 2 * allowed
            places_left = np.unique(np.stack([lengths, texts, members, first])[:, possible], axis=1)
            for length in np.unique(places_left[0]).tolist():
                _, texts, members, first = places_left[:, places_left[0] == length]
                width = length + 3 * (length // WORDS_PER_EDIT)
                for i in range(0, len(texts), max(1, _BATCH // width)):
                    part = slice(i, i + max(1, _BATCH // width))
                    self._confirm(words, offsets, texts[part], members[part], first[part], width, found)
        return found

    def _confirm(self, words: np.ndarray, offsets: np.ndarray, texts: np.ndarray, members: np.ndarray, first: np.ndarray,
                 width: int, found: list[dict[int, tuple[int, int]]]) -> None:
        """Add the items of one length that are close enough to a part of the ``width`` words from ``first`` on."""
        length = int(self.lengths[members[0]])
        at = first[:, None] + np.arange(width)
        inside = (at >= offsets[texts][:, None]) & (at < offsets[texts + 1][:, None])
        stretches = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
        edits, starts = fewest_edits(self.items[length][self.rows[members]], stretches)
        starts = np.maximum(first + starts - offsets[texts], 0)
        for hit in np.flatnonzero(edits <= length // WORDS_PER_EDIT):
            text, item, new = int(texts[hit]), int(members[hit]), (int(starts[hit]), int(edits[hit]))
            if item not in found[text] or new[::-1] < found[text][item][::-1]:
                found[text][item] = new


def _add_leaks(rows: DataFrame, items: list[tuple[int | None, str | None]]) -> DataFrame:
    schema = StructType([f for f in rows.schema.fields if f.name != "leaks"] + [StructField("leaks", LEAKS)])
    text_at, leaks_at = rows.columns.index("text"), rows.columns.index("leaks")
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [own[offsets[i] : offsets[i + 1]] for own, offsets in _words([text for _, text in shared.value])
                 for i in range(len(offsets) - 1)]
        index = ItemIndex([item_id for item_id, _ in shared.value], words)
        for batch in batches:
            leaks = batch.column(leaks_at).to_pylist()
            at = 0
            for own, offsets in _words(batch.column(text_at).to_pylist()):
                for found in index.find(own, offsets):
                    leaks[at] = leaks[at] + [{"item_id": index.ids[i], "word": word, "edits": edits}
                                             for i, (word, edits) in sorted(found.items())]
                    at += 1
            kept = [batch.column(i) for i in range(batch.num_columns) if i != leaks_at]
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int32()), ("edits", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*kept, pa.array(leaks, type=kind)], names=schema.names)

    return rows.mapInArrow(search, schema)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to the columns of ``documents``: the benchmark items each text holds.

    A leak has the ``item_id``, the ``word`` where the closest copy starts and its
    ``edits``. A column named ``leaks`` is replaced. Null and empty texts leak
    nothing; null items and those without words are never found. Items that repeat
    are all reported. Without items every list is empty.
    """
    rows = documents.select(*[f"`{c}`" for c in documents.columns if c != "leaks"])
    rows = rows.withColumn("leaks", F.lit([]).cast(LEAKS))
    count = benchmark.count()
    passes = math.ceil(count / ITEMS_PER_PASS)
    for number in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        rows = _add_leaks(rows, sorted(((r["item_id"], r["text"]) for r in part.select("item_id", "text").collect()),
                                       key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")))
    return rows
