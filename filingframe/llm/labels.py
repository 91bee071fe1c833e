"""Labelled documents as training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, from the CRC-32 of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_texts(documents: DataFrame, labels: DataFrame, label: str, learned: Column, most: int) -> DataFrame:
    """Texts with their ``label``, at most ``most``, from the labels that ``learned`` admits.

    If more are labelled, the ones with the smallest id hashes are taken, so a
    run repeats. A document labelled twice counts as 1 if any label is 1. Only
    this bounded list of ids is broadcast.
    """
    known = (labels.where(learned & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
