"""Ready-made jobs over a folder of text tables, one function per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.llm import (
    bpe,
    decontamination,
    near_duplicates,
    nearest_neighbours,
    personal_data,
    quality,
    repeated_text,
    token_alignment,
    toxicity,
    url_filter,
)
from filingframe.llm.labels import fold
from filingframe.llm.tables import digest, read_table

NEIGHBOURS = 10
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level BPE one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), NEIGHBOURS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and places."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train(documents))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        digest(personal_data.span_text(F.col("base_spans"))).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds, with the word where it starts and its edits."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(documents, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, with digests of its token ids and of the decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode_and_decode(documents, tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four of five folds of the labels."""
    documents, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    machine = toxicity.train(documents, read_table(spark, folder, "labels"), ~held_out)
    return _scored(toxicity.score_toxicity(documents, machine), "toxicity", held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from two of three folds of the labels."""
    documents, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 3) == 1
    model = quality.train(documents, read_table(spark, folder, "labels"), ~held_out)
    return _scored(quality.score_quality(documents, model), "quality_score", held_out)


def _scored(rows: DataFrame, score: str, held_out: Column) -> DataFrame:
    return rows.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(score).alias("score"),
                       (F.col(score) >= 0.5).cast("int").alias("predicted"))


def repeated_text_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once strings repeated anywhere are cut."""
    return repeated_text.remove_repeated_text(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rules, or by trees that learned from the URLs the rules decide."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentence-piece vocabulary line up in each document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_alignment.align_tokens(documents, tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
