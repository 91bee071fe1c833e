"""Toxicity scores from a factorization machine over hashed terms.

Each term has a weight and a short vector. A document's score adds the weights
of its terms and the products of each pair's vectors, so that two terms can
count for more together than apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from filingframe.llm.labels import training_texts
from filingframe.llm.words import LETTERS, text_blocks, word_hashes

HASH_BITS = 20
#: Terms that get a weight: those whose presence differs most between the labels.
TERMS = 256
FACTORS = 4
#: Pull of the weights towards zero, in training rows.
WEIGHT_DECAY = 0.2
MAX_TRAINING_ROWS = 16_000
_BATCH = 256
_STEPS = 2500


def hashed_terms(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct hashed words of each text, sorted."""
    for block in text_blocks(texts):
        hashes, offsets = word_hashes(block, LETTERS)
        buckets = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            own = np.sort(buckets[start:end])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


@dataclass
class FactorizationMachine:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def presence(self, documents: list[np.ndarray]) -> np.ndarray:
        """One row per document with a 1 for each of the machine's terms it holds."""
        out = np.zeros((len(documents), len(self.terms)), dtype=np.float32)
        place = np.full(1 << HASH_BITS, -1, dtype=np.int32)
        place[self.terms] = np.arange(len(self.terms))
        for row, own in zip(out, documents, strict=True):
            at = place[own]
            row[at[at >= 0]] = 1
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.factors
        pairs = 0.5 * (sums**2 - x @ self.factors**2).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(documents: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit a machine by Adam on the logistic loss. One label only gives a constant score."""
    labels = np.asarray(labels, dtype=np.float32)
    rate = float(np.clip(labels.mean() if len(labels) else 0, 1e-6, 1 - 1e-6))
    machine = FactorizationMachine(np.zeros(0, np.int64), float(np.log(rate / (1 - rate))),
                                   np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32))
    if not len(labels) or labels.min() == labels.max():
        return machine
    counts = [np.bincount(np.concatenate([d for d, y in zip(documents, labels, strict=True) if y == side]),
                          minlength=1 << HASH_BITS) for side in (0, 1)]
    total = counts[0] + counts[1]
    expected = total * rate
    contrast = np.abs(counts[1] - expected) / np.sqrt(expected * (1 - rate) + 1)
    chosen = np.lexsort([np.arange(len(total)), -contrast])[:TERMS]
    machine.terms = np.sort(chosen[total[chosen] >= 3])
    size = len(machine.terms)
    random = np.random.default_rng(7)
    values = {"bias": np.full(1, machine.bias, np.float32), "weights": np.zeros(size, np.float32),
              "factors": random.normal(0, 0.05, (size, FACTORS)).astype(np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    x, step, decay = machine.presence(documents), 0, WEIGHT_DECAY / len(labels)
    while step < _STEPS:
        order = random.permutation(len(labels))
        for start in range(0, len(order), _BATCH):
            rows, step = x[order[start : start + _BATCH]], step + 1
            machine.bias, machine.weights, machine.factors = values["bias"][0], values["weights"], values["factors"]
            error = (machine.score(rows) - labels[order[start : start + _BATCH]])[:, None] / len(rows)
            pulls = rows.T @ error
            slopes = {"bias": error.sum(axis=0), "weights": pulls[:, 0] + decay * machine.weights,
                      "factors": rows.T @ (error * (rows @ machine.factors)) - pulls * machine.factors
                      + decay * machine.factors}
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                values[name] = values[name] - 0.01 * (mean / (1 - 0.9**step)) / (
                    np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    machine.bias, machine.weights, machine.factors = float(values["bias"][0]), values["weights"], values["factors"]
    return machine


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [t.tobytes() for t in hashed_terms(batch["text"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(terms, type=pa.binary())], names=["label", "terms"])


def train(documents: DataFrame, labels: DataFrame, learned: Column,
          max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``max_rows`` documents that ``labels`` marks in its ``toxic`` column.

    ``learned`` is a condition on the rows of ``labels``.
    """
    rows = sorted(training_texts(documents, labels, "toxic", learned, max_rows)
                  .mapInArrow(_term_rows, "label int, terms binary").collect())  # Spark's order varies, the model must not
    return fit([np.frombuffer(r["terms"], dtype=np.int32) for r in rows], np.array([r["label"] for r in rows]))


def score_toxicity(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to the columns of ``documents``.

    A column of that name is replaced. A null or empty text has no terms and
    gets the score of the bias alone.
    """
    rows = documents.select(*[f"`{c}`" for c in documents.columns if c != "toxicity"])
    text_at = rows.columns.index("text")
    schema = StructType([*rows.schema.fields, StructField("toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = list(hashed_terms(batch.column(text_at).to_pylist()))
            scores = machine.score(machine.presence(terms)) if terms else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, type=pa.float64())], names=schema.names)

    return rows.mapInArrow(score, schema)
