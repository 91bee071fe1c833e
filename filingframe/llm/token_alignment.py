"""Alignment of two tokenizers over the same texts.

Each text is encoded by a byte-level BPE vocabulary (side A, with a space put
in front) and by a sentence-piece model (side B, which adds that space itself).
Both sides' tokens cover the same bytes, so tokens are linked by their places:

1. ``pandas.merge_asof``, keyed by document, finds for each token start the
   other side's token that covers it. Two tokens overlap exactly if one of them
   covers the other's start, so both directions together give all links.
2. Places where both sides' tokens end cut the tokens into groups.
3. Links are counted by id pair inside blocks of texts and then over all texts.
   The totals go back to the blocks, so single links are never shuffled.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm.bpe import SPLIT_PATTERN, BytePairCodec
from filingframe.llm.tables import settled

#: Characters of text that are aligned at once; a longer text stands alone.
SLICE_CHARS = 1 << 20
#: Characters of text whose links share one list of id pairs.
BLOCK_CHARS = 1 << 23
_CACHED_WORDS = 1 << 19

_TEXT_FIELDS = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_pairs")]
_TEXT_FIELDS.append(("groups_sha256", pa.string()))


@dataclass
class Aligned:
    """What one slice of texts gives; ``pairs`` and ``texts`` have one entry per link."""

    counts: np.ndarray  # columns: tokens of A, tokens of B, groups, links
    groups: list[str]
    pairs: np.ndarray
    texts: np.ndarray


class TokenAligner:
    """Encodes texts with both vocabularies and links tokens that share bytes."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        codec = BytePairCodec(json.loads(byte_vocabulary))
        ranks = {token: i for i, token in enumerate(codec.strings.to_pylist()) if token and i not in codec.added.values()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.b_size)]
        #: No piece reaches over the start of a word, so equal words have equal tokens.
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.words: dict[str, bytes] = {}
        self.bytes = codec.strings, pa.array([
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
            for p in pieces], type=pa.binary())
        #: Each id as text with the separator that follows it: inside a side of a group, and at its end.
        self.written = pa.array([f"{i}{end}" for strings, last in zip(self.bytes, "|;", strict=True)
                                 for i in range(len(strings)) for end in (",", last)])

    def _piece_ids(self, text: str) -> np.ndarray:
        if not self.by_word or "  " in text or text[:1] in ("", " ") or text[-1] == " ":
            return self.b.encode(text, return_type="numpy")
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        words = text.split(" ")
        new = list(set(words).difference(self.words))
        self.words.update(zip(new, (ids.tobytes() for ids in self.b.encode(new, return_type="numpy", num_threads=1)), strict=True))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32)

    def _tokens(self, ids: list[np.ndarray], texts: list[bytes], side: int) -> tuple[pd.DataFrame, np.ndarray]:
        """All tokens with their text and first byte, and whether each text's tokens spell it."""
        sizes = np.array([len(i) for i in ids])
        flat = np.concatenate(ids).astype(np.int32)
        spelled = self.bytes[side].take(pa.array(flat))
        places = np.frombuffer(spelled.buffers()[1], dtype=np.int32, count=len(flat) + 1)
        edges = places[np.concatenate([[0], np.cumsum(sizes)])]
        data = memoryview(spelled.buffers()[2] or b"").cast("B")
        equal = np.array([data[i:j] == text for i, j, text in zip(edges[:-1], edges[1:], texts, strict=True)], dtype=bool)
        text = np.repeat(np.arange(len(texts)), sizes)
        return pd.DataFrame({"text": text, "start": places[:-1].astype(np.int64) - edges[text], "id": flat}), equal

    def align(self, texts: list[str]) -> Aligned:
        spaced = [f" {t}".encode() if t else b"" for t in texts]
        a, a_equal = self._tokens([self.a.encode_to_numpy(f" {t}" if t else "") for t in texts], spaced, 0)
        b, b_equal = self._tokens([self._piece_ids(t) for t in texts], spaced, 1)
        equal, first = a_equal & b_equal, np.concatenate([[0], np.cumsum([len(t) for t in spaced])])
        for side in (a, b):
            side["start"] += first[side["text"]]  # merge_asof needs starts that rise over all texts
        a, b = (side[equal[side["text"]]].reset_index(drop=True).rename_axis("at").reset_index() for side in (a, b))

        keep = ["text", "start", "at"]
        from_a = pd.merge_asof(a[keep], b[keep].assign(other=b["start"]), on="start", by="text", suffixes=("_a", "_b"))
        from_b = pd.merge_asof(b[keep], a[keep].assign(other=a["start"]), on="start", by="text", suffixes=("_b", "_a"))
        from_b = from_b[from_b["other"] != from_b["start"]]  # tokens with equal starts are linked already
        at_a, at_b, text = (np.concatenate([from_a[c], from_b[c]]) for c in ("at_a", "at_b", "text"))
        pairs = a["id"].to_numpy(np.int64)[at_a] * self.b_size + b["id"].to_numpy()[at_b]

        a_last, b_last = _ends_group(a, b), _ends_group(b, a)
        counts = np.stack([np.bincount(x, minlength=len(texts)) for x in (a["text"], b["text"], a["text"][a_last], text)], axis=1)
        return Aligned(counts, self._groups(a["id"].to_numpy(), b["id"].to_numpy(), a_last, b_last, counts), pairs, text)

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, counts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        written = self.written.take(pa.array(np.concatenate([2 * a + a_last, 2 * (len(self.bytes[0]) + b) + b_last])[order]))
        places = np.frombuffer(written.buffers()[1], dtype=np.int32, count=len(order) + 1)
        edges = places[np.concatenate([[0], np.cumsum(counts[:, 0] + counts[:, 1])])]
        data = memoryview(written.buffers()[2] or b"").cast("B")
        return [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(edges[:-1], edges[1:], strict=True)]


def _ends_group(own: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """Whether a token of the other side ends where each token does.

    A token ends where the next one starts. The last one of a text always ends a group.
    """
    text, start = own["text"].to_numpy(), own["start"].to_numpy()
    shared = np.isin(start, other["start"].to_numpy())
    return np.append(shared[1:] | (text[1:] != text[:-1]), True)[: len(own)]


@dataclass
class Vocabularies:
    """Both vocabularies as file contents; each worker process builds its aligner once."""

    byte_vocabulary: str
    piece_model: bytes

    @cached_property
    def aligner(self) -> TokenAligner:
        return TokenAligner(self.byte_vocabulary, self.piece_model)

    def __getstate__(self) -> dict:
        return {"byte_vocabulary": self.byte_vocabulary, "piece_model": self.piece_model}


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype(np.int32).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=np.int32)


def _block(doc_ids: list[int | None], parts: list[Aligned]) -> pa.RecordBatch:
    """One row for a block of texts: its distinct id pairs, and how often each text uses which."""
    firsts = np.cumsum([0, *(len(p.groups) for p in parts)])
    used, pairs = pd.factorize(np.concatenate([p.pairs for p in parts]))
    texts = np.concatenate([p.texts + first for p, first in zip(parts, firsts, strict=False)])
    uses, times = np.unique(texts * max(len(pairs), 1) + used, return_counts=True)
    text, place = np.divmod(uses, max(len(pairs), 1))
    n_pairs = np.bincount(text, minlength=len(doc_ids))
    counts = np.concatenate([p.counts for p in parts])
    rows = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), *(pa.array(c, pa.int64()) for c in counts.T), pa.array(n_pairs, pa.int64()),
         pa.array([g for p in parts for g in p.groups], pa.string())], fields=[pa.field(*f) for f in _TEXT_FIELDS])
    links = np.bincount(used, minlength=len(pairs)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
         *(pa.array([x], pa.binary()) for x in (pairs.tobytes(), links.tobytes(), _packed(place), _packed(times)))],
        names=["texts", "pairs", "pair_links", "places", "times"])


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, *columns in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "pair_links")), strict=True):
            pairs, links = (np.frombuffer(c, dtype=np.int64) for c in columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.full(len(pairs), block), np.arange(len(pairs), dtype=np.int32), pairs, links)],
                names=["block", "place", "pair", "links"])


def _total_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, places, times, known in zip(*(batch[c] for c in ("texts", "places", "times", "known")), strict=True):
            rows = texts.values
            out = {name: rows.field(name) for name, _ in _TEXT_FIELDS}
            place, times = _unpacked(places.as_py()), _unpacked(times.as_py())
            text = np.repeat(np.arange(len(rows)), out.pop("n_pairs").to_numpy())
            totals, best = np.zeros((2, place.max(initial=-1) + 1), dtype=np.int64)
            if known.is_valid:
                at = known.values.field("place").to_numpy()
                totals[at] = known.values.field("total").to_numpy()
                best[at] = known.values.field("is_best").to_numpy(zero_copy_only=False)
            for name, of_pair in (("n_best", best), ("count_sum", totals)):
                sums = np.zeros(len(rows), dtype=np.int64)
                np.add.at(sums, text, times * of_pair[place])
                out[name] = pa.array(sums)
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))


def align_tokens(documents: DataFrame, byte_vocabulary_path: str, piece_model_path: str) -> DataFrame:
    """Align the tokens of two vocabularies in every text of ``documents``.

    Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b``, the tokens of
    each side; ``n_groups``, the parts between places where both sides' tokens
    end; ``n_links``, the pairs of tokens that share bytes; ``groups_sha256`` of
    the groups' ids; ``count_sum``, over the links, how many links of all texts
    have the same two ids; and ``n_best``, the links whose ids no other id of
    side A beats, for that id of side B.

    Strings of special tokens are plain text. A null or empty text, or one that a
    side's tokens do not spell exactly, has no tokens, only zeros and an empty
    digest. Repeated rows count each time. An empty table gives no rows, and
    columns other than ``doc_id`` and ``text`` are ignored. Memory grows with the
    longest text, of which a task holds the tokens of both sides.
    """
    with open(byte_vocabulary_path, encoding="utf-8") as vocabulary, open(piece_model_path, "rb") as model:
        shared = documents.sparkSession.sparkContext.broadcast(Vocabularies(vocabulary.read(), model.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, texts, size, held = [], [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                if texts and size + len(text) > SLICE_CHARS:
                    parts.append(shared.value.aligner.align(texts))
                    texts, size, held = [], 0, held + size
                    if held > BLOCK_CHARS:
                        yield _block(ids, parts)
                        ids, parts, held = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield _block(ids, [*parts, shared.value.aligner.align(texts)])

    fields = ", ".join(f"{name}: {'string' if kind == pa.string() else 'long'}" for name, kind in _TEXT_FIELDS)
    blocks = settled(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, f"texts array<struct<{fields}>>, pairs binary, pair_links binary, places binary, times binary")
        .withColumn("block", F.monotonically_increasing_id()))
    pairs = blocks.select("block", "pairs", "pair_links").mapInArrow(_list_pairs, "block long, place int, pair long, links long")
    totals = (pairs.groupBy("pair").agg(F.sum("links").alias("total"))
              .withColumn("b", F.col("pair") % sentencepiece.SentencePieceProcessor(model_file=piece_model_path).get_piece_size()))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("is_best"))
    known = (pairs.select("block", "place", "pair").join(judged, "pair").groupBy("block")
             .agg(F.collect_list(F.struct("place", "total", "is_best")).alias("known")))
    return blocks.join(known, "block", "left").select("texts", "places", "times", "known").mapInArrow(
        _total_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
