"""Corpus queries over a folder of landed tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import (
    byte_bpe,
    importance_draw,
    language_id,
    line_quality,
    line_templates,
    shards,
    source_mix,
    token_counts,
    top_inner_products,
    url_filter,
)
from loanlake.llm import exact_copies as exact
from loanlake.llm import near_copies as near
from loanlake.llm import source_divergence as divergence

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: The score from which a document counts as good.
GOOD_FROM = 0.3
#: Sites and paths that are decided without looking at the URL's characters.
URL_RULES = [
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(n_folds: int) -> Column:
    """The fold that a document's id puts it in, the same in every table."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled two thirds of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    filters = language_id.learn_filters(docs.where("not held_out"))
    judged = docs.select("doc_id", "held_out", language_id.language_of(F.col("text"), filters).alias("language"))
    return judged.select("doc_id", "held_out", "language.lang_pred", "language.score")


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = byte_bpe.read_vocabulary(_tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return token_digests(byte_bpe.encode_documents(docs, vocabulary), vocabulary)


def token_digests(coded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per encoded row: ``doc_id``, ``n_tokens`` and digests of the ids and of the decoded bytes."""
    return coded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_inner_products.exact_top_k(vectors.select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from four fifths of the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = line_quality.learn_quality(docs, labels.where(_fold(5) != 0))
    score = line_quality.quality_of(F.col("text"), model)
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that recur across documents."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return line_templates.without_recurring_lines(docs).select("row.doc_id", "n_dropped", "text")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies, and the document of each that stays."""
    return near.near_copies(_documents(spark, data_dir).select("doc_id", "text"))


def word_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of ``TOKEN_LIMIT``.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = token_counts.read_vocabulary(_tokenizer_file(WORD_VOCABULARY, tokenizer_dir))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    table = token_counts.prefix_counts(F.col("text"), vocabulary).alias("table")
    counted = _documents(spark, data_dir).select("doc_id", n_bytes, table)
    n_tokens = token_counts.total_tokens(F.col("table"))
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    planned = source_mix.planned_mix(_documents(spark, data_dir).select("doc_id", "source", "text"))
    return planned.select("row.doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact.exact_copies(_documents(spark, data_dir))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, with each document's place in its shard."""
    placed = shards.byte_shards(_documents(spark, data_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark's texts."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("text")
    return importance_draw.importance_draw(_documents(spark, data_dir).select("doc_id", "text"), target)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the learned filter."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    model = url_filter.learn_filter(url_filter.labelled_urls(spark))
    return url_filter.judged(pages, URL_RULES, model).select("row.page_id", "host", "path", "rule", "verdict", "score")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the documents' sources diverge in vocabulary, and in which terms."""
    return divergence.source_divergence(_documents(spark, data_dir).select("text", "lang", "source"))
