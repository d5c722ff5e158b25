"""Draw the documents of a corpus that look most like a target collection.

A text's features are its runs of up to ``longest_run`` consecutive words, hashed into
buckets.  A bucket's gain is the logarithm of how much commoner it is in the target
texts than in the corpus, and a document's weight the mean gain of its features.
Seeded Gumbel noise on top turns the highest scores into a random draw by importance.

The draw is a distributed quickselect: random pivots of the composite key (score, then
``doc_id``) are placed by exact counts of the keys below, at and above each, until one of
them is the last key to be drawn.  Only the winners are sorted and ranked.

A null or wordless text has no features and weight 0.  Rows are drawn one by one, also
where a ``doc_id`` repeats or is null; null ids lose ties, and rows that tie in everything
are ranked in any order.  An empty corpus gives an empty result and an empty target
leaves only the corpus's own frequencies.  Columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanlake.llm.numbering import numbered
from loanlake.llm.words import LETTERS_AND_DIGITS, word_blocks
from loanlake.sources import workspace

NO_ID = (1 << 63) - 1
HASH_RANGE = 1 << 32
#: Pivots placed in one pass over the keys.
N_PIVOTS = 12


def feature_buckets(text: bytes | None, n_buckets: int, longest_run: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per block of a text its number of words and the buckets of its features."""
    before: list[bytes] = []
    for words in word_blocks(text, LETTERS_AND_DIGITS):
        joined = before + words
        features = list(words)
        for size in range(2, longest_run + 1):
            # Runs that end in this block; they may begin in the one before.
            ends = range(max(len(before) + 1, size), len(joined) + 1)
            features += [b" ".join(joined[end - size : end]) for end in ends]
        hashes = np.fromiter(map(zlib.crc32, features), np.int64, len(features))
        yield len(words), hashes % n_buckets
        before = joined[len(joined) - longest_run + 1 :] if longest_run > 1 else []


def bucket_counts(texts: DataFrame, n_buckets: int, longest_run: int) -> np.ndarray:
    """Features of all ``texts`` in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in feature_buckets(text.as_py(), n_buckets, longest_run):
                    held += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(n_buckets)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    n_buckets = len(corpus)
    ratio = (target + 1) * (corpus.sum() + n_buckets) / ((corpus + 1) * (target.sum() + n_buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(text: Column, gains: np.ndarray, longest_run: int) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight`` for a text column."""
    names = ["n_words", "n_features", "weight"]

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            for n_words, buckets in feature_buckets(text.as_py(), len(gains), longest_run):
                found[:, i] += n_words, len(buckets), gains[buckets].sum()
        found[2] //= np.maximum(found[1], 1)
        return pa.StructArray.from_arrays([pa.array(column) for column in found], names)

    return weigh(text.cast("binary"))


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel variate drawn from the seed and ``doc_id``."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / HASH_RANGE
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _as_column(key: Row) -> Column:
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in key.asDict().items()])


def kth_key(keys: DataFrame, k: int) -> Row:
    """The ``k``-th smallest ``key`` (from 1) of a table of at least ``k`` rows.

    ``key`` is a struct of longs.  Each pass counts all keys between the bounds found so
    far that are below and at random pivots, and keeps the gap that holds the wanted one.
    """
    key, between, round_no = F.col("key"), F.lit(True), 0
    while True:
        rest = keys.where(between)
        draws = [F.min(F.struct(F.xxhash64("key", F.lit(round_no * N_PIVOTS + i)), "key")).alias(f"_{i}") for i in range(N_PIVOTS)]
        pivots = sorted({drawn["key"] for drawn in rest.agg(*draws).first()})
        parts = [F.count_if(condition) for p in pivots for condition in (key < _as_column(p), key == _as_column(p))]
        counts = rest.agg(*parts).first()
        passed = 0
        for pivot, below, at in zip(pivots, counts[::2], counts[1::2], strict=True):
            if k <= below:
                between = between & (key < _as_column(pivot))
                break
            if k <= below + at:
                return pivot
            passed, last = below + at, pivot
        if passed:
            between = between & (key > _as_column(last))
        k, round_no = k - passed, round_no + 1


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    n_buckets: int = 10_000,
    longest_run: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn; the others have no ``rank``.  ``target`` needs a column ``text``.
    """
    gains = bucket_gains(bucket_counts(docs, n_buckets, longest_run), bucket_counts(target, n_buckets, longest_run))
    folder = workspace.new_folder(docs.sparkSession, "importance")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), weighed(F.col("text"), gains, longest_run).alias("w"))
    score = (F.col("w.weight") + noise(seed)).alias("score")
    found.select("doc_id", "w.*", score, F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    key = F.struct((-F.col("score")).alias("score"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "row")
    scored = docs.sparkSession.read.parquet(folder).withColumn("key", key)
    columns = ["doc_id", "n_features", "weight", "score"]
    eligible = F.col("n_words") >= least_words
    n_drawn = scored.where(eligible).count() * percent // 100
    if not n_drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = eligible & (F.col("key") <= _as_column(kth_key(scored.where(eligible).select("key"), n_drawn)))
    winners = numbered(scored.where(drawn).select(*columns, "key"), "rank", "key")
    losers = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return winners.select(*columns, (F.col("rank") + 1).alias("rank")).union(losers)
