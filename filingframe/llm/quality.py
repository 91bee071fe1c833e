"""Quality scores by nearest-neighbour voting in a latent semantic space.

A text becomes counts of short shape patterns: runs of three characters in
which letters stand for their case and digits for any digit, plus how often its
words repeat. A singular value decomposition of the labelled texts' weighted
counts gives a latent space. Every document is compared with all labelled
vectors, and the nearest ones vote by their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from filingframe.llm.labels import training_texts
from filingframe.llm.words import text_blocks, word_hashes

MAX_TRAINING_ROWS = 4_000
LATENT_SIZE = 48
NEIGHBOURS = 15
_BLOCK_ROWS = 512
_SHAPES = 16
_PATTERNS = _SHAPES**3
#: Further counts: shares of repeated words and word pairs, in steps.
_REPEATS = 16


def _shape_codes() -> np.ndarray:
    """A number below 16 for each byte: a class of letters, digits or white space, or a group of punctuation."""
    codes = np.full(256, 4, dtype=np.int32)
    for byte in range(128):
        letter = chr(byte)
        codes[byte] = (0 if letter.islower() else 1 if letter.isupper() else 2 if letter.isdigit()
                       else 3 if letter.isspace() else 5 + byte % 11)
    return codes


_CODES = _shape_codes()


def shape_counts(texts: list[str | None]) -> np.ndarray:
    """One row of pattern counts, as logarithms, per text. Texts without words give zeros."""
    rows = []
    for text in texts:
        row = np.zeros(_PATTERNS + 2 * _REPEATS, dtype=np.float32)
        data = (text or "").encode("utf-8", "surrogatepass")
        codes = _CODES[np.frombuffer(data, dtype=np.uint8)]
        if len(codes) > 2:
            codes = (codes[:-2] * _SHAPES + codes[1:-1]) * _SHAPES + codes[2:]
            row[:_PATTERNS] = np.bincount(codes, minlength=_PATTERNS)
        rows.append(row)
    at = 0
    for block in text_blocks(texts):
        hashes, offsets = word_hashes(block)
        for data, start, end in zip(block, offsets[:-1], offsets[1:], strict=True):
            own = hashes[start:end]
            if len(own) > 1:
                for i, terms in enumerate((own, own[1:] * np.uint64(3) + own[:-1])):
                    terms = np.sort(terms)
                    share = np.count_nonzero(terms[1:] == terms[:-1]) / len(terms)
                    rows[at][_PATTERNS + i * _REPEATS + int(share * (_REPEATS - 1))] = len(data) / 8
            at += 1
    return np.array(rows)


@dataclass
class NeighbourVote:
    """Labelled vectors of unit length and the projection that made them."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of unit length; a row without counts gives zeros."""
        weighted = np.log1p(counts) * self.weights
        vectors = weighted @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest labels' mean, weighted by similarity above the least possible."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = []
        for start in range(0, len(vectors), _BLOCK_ROWS):
            likeness = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            nearest = np.argpartition(-likeness, min(NEIGHBOURS, likeness.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
            weights = np.take_along_axis(likeness, nearest, axis=1).astype(np.float64) + 1.001
            scores.append((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1))
        return np.concatenate(scores) if scores else np.zeros(0)


def fit(counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
    """Fit the latent space by a randomised singular value decomposition."""
    if not len(labels):
        empty = np.zeros((_PATTERNS + 2 * _REPEATS, 1))
        return NeighbourVote(np.ones(1), empty, np.zeros((0, 1)), np.zeros(0))
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 0.1
    weighted = np.log1p(counts) * weights
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    size = min(LATENT_SIZE, *weighted.shape)
    basis = np.random.default_rng(7).normal(size=(weighted.shape[1], size)).astype(np.float32)
    for _ in range(5):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    vote = NeighbourVote(weights, basis, np.zeros((0, size)), np.asarray(labels, dtype=np.float64))
    vote.vectors = vote.project(counts)
    return vote


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [row.astype(np.float16).tobytes() for row in np.log1p(shape_counts(batch["text"].to_pylist()))]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(counts, type=pa.binary())], names=["label", "counts"])


def train(documents: DataFrame, labels: DataFrame, learned: Column, max_rows: int = MAX_TRAINING_ROWS) -> NeighbourVote:
    """Fit on at most ``max_rows`` documents that ``labels`` marks in its ``quality`` column.

    ``learned`` is a condition on the rows of ``labels``.
    """
    rows = sorted(training_texts(documents, labels, "quality", learned, max_rows)
                  .mapInArrow(_count_rows, "label int, counts binary").collect())  # Spark's order varies, the model must not
    counts = np.array([np.frombuffer(r["counts"], dtype=np.float16) for r in rows], dtype=np.float32)
    return fit(np.expm1(counts), np.array([r["label"] for r in rows]))


def score_quality(documents: DataFrame, model: NeighbourVote) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to the columns of ``documents``.

    A column of that name is replaced. A null or empty text is a zero vector, to
    which all labelled vectors are equally near. Without labelled rows every
    score is 0.5. The model has at most as many vectors as training rows and is
    broadcast.
    """
    rows = documents.select(*[f"`{c}`" for c in documents.columns if c != "quality_score"])
    text_at = rows.columns.index("text")
    schema = StructType([*rows.schema.fields, StructField("quality_score", DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.weights, model.projection, model.vectors, model.labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vote = NeighbourVote(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                part = batch.slice(start, _BLOCK_ROWS)
                scores = vote.vote(vote.project(shape_counts(part.column(text_at).to_pylist())))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, type=pa.float64())],
                                                 names=schema.names)

    return rows.mapInArrow(score, schema)
