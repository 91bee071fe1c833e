"""Cleans a corpus for training: five stages, each written and read again.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, personal data is redacted, and the rest
is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from filingframe.llm.labels import fold
from filingframe.llm.queries import tokenizer_file
from filingframe.llm.tables import read_table
from filingframe.session import work_dir


def _like(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    machine = toxicity.train(docs, read_table(spark, sf_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    return _like(toxicity.score_toxicity(docs, machine).where("toxicity < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return _like(found.where(F.size("leaks") == 0), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Also brings ``n_chars`` up to date with the redacted text."""
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    found = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return _like(found, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids``; the text is the one decoded from them."""
    tokens = bpe.encode_and_decode(docs, tokenizer_file())
    return tokens.withColumn("text", F.when(F.col("text").isNotNull(), F.col("decoded"))).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's rows."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
