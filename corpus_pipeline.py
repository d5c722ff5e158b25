"""Prepare a corpus: from raw documents to the token ids of a weighted mix.

Each stage takes the documents that the one before it left, written as Parquet
under the session's checkpoint folder, so a lost executor costs no more than the
stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import byte_bpe, jobs, language_id, line_templates, near_copies, source_mix
from loanlake.sources import workspace


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages labelled in the corpus."""
    return language_id.known_languages(docs, language_id.learn_filters(docs.select("doc_id", "text", "lang")))


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across documents."""
    return line_templates.deduplicated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs, whole_documents=True)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the mix; ``intact`` says whether the ids decode to the text."""
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_VOCABULARY))
    coded = byte_bpe.encode_documents(docs, vocabulary)
    text = F.encode(F.coalesce("row.text", F.lit("")), "UTF-8")
    intact = byte_bpe.decoded(F.col("ids"), vocabulary) == text
    return coded.select("row.doc_id", "row.source", F.size("ids").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("known_languages", known_languages),
    ("distinct_lines", distinct_lines),
    ("distinct_documents", distinct_documents),
    ("weighted_mix", weighted_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = workspace.new_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
