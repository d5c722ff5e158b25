"""Find documents with equal texts through an extendible-hash index on shared files.

Texts are equal when they match after every space, tab, newline, vertical tab,
form feed and carriage return is deleted.  The first bits of a text's hash are its
slot in a directory, which names the bucket that holds the text.  The directory
doubles, one more bit at a time, until the texts of every bucket fit
``bucket_bytes``, its longest text aside; slots that need no split share a bucket.
In its bucket, a text is compared byte by byte with those of the same hash, so
texts that only share a hash stay separate links of one chain.  Copies fold together
before they are shuffled, however many there are.  The index is written in ranges of
buckets, one range per task; every document then goes through the directory to its
bucket and follows the chain there to its own text.

A null text counts as empty.  Of equal texts the longest original (in code
points) stays, then the smallest ``doc_id``; a null ``doc_id`` loses to any
other.  Of rows that agree in all of this, any one stays, so every group keeps
exactly one row.  An empty table gives an empty result; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.sources import workspace

BLANKS = " \t\n\x0b\x0c\r"
HASH_BITS = 64


def squeezed(text: Column) -> Column:
    """The text without blanks, '' for null."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def _keyed(docs: DataFrame) -> DataFrame:
    plain = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("n_points"),
        squeezed(F.col("text")).alias("squeezed"),
    )
    return plain.select(
        F.monotonically_increasing_id().alias("row"),
        "*",
        F.xxhash64("squeezed").alias("key"),
        F.octet_length("squeezed").alias("n_bytes"),
        F.sha2("squeezed", 256).alias("text_sha256"),
    )


def slot(depth: int) -> Column:
    """The first ``depth`` bits of ``key``."""
    return F.shiftrightunsigned("key", HASH_BITS - depth)


def _fits(bucket_bytes: int) -> Column:
    return F.col("held") - F.col("longest") <= bucket_bytes


def directory(keys: DataFrame, bucket_bytes: int) -> tuple[int, DataFrame]:
    """The directory's depth, and the ``bucket`` of each ``slot`` in use with its own ``depth``.

    ``keys`` holds ``key`` and ``n_bytes`` per document.  A bucket is named by its first slot.
    """
    texts = keys.groupBy("key").agg(F.max("n_bytes").cast("long").alias("n_bytes"))
    held = [F.sum("n_bytes").alias("held"), F.max("n_bytes").alias("longest")]
    total = texts.agg(F.sum("n_bytes")).first()[0] or 0
    least = depth = max(1, (total // bucket_bytes).bit_length())
    while depth < HASH_BITS and not texts.groupBy(slot(depth)).agg(*held).where(~_fits(bucket_bytes)).isEmpty():
        depth += 1
    slots = texts.groupBy(slot(depth).alias("slot")).agg(*held)
    # Each slot belongs to the largest bucket that fits among those around it.
    around = slots.withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(depth))))
    first_slot = F.expr(f"shiftleft(shiftrightunsigned(slot, {depth} - depth), {depth} - depth)")
    buckets = (
        around.groupBy("depth", first_slot.alias("bucket"))
        .agg(F.sum("held").alias("held"), F.max("longest").alias("longest"), F.collect_list("slot").alias("slots"))
        .where(_fits(bucket_bytes) | (F.col("depth") == depth))
    )
    named = buckets.select("depth", "bucket", F.explode("slots").alias("slot"))
    return depth, named.groupBy("slot").agg(F.min_by("bucket", "depth").alias("bucket"), F.min("depth").alias("depth"))


def index_entries(texts: DataFrame) -> DataFrame:
    """One entry per distinct text of each bucket.

    Columns: ``bucket``, ``key``, ``text_sha256`` (of the text without blanks),
    ``keep_id``, ``keep_points`` and ``group_size``.
    """
    # Longest text, then smallest id, as one number that a hash aggregate can hold.
    rank = F.expr("n_points * 36893488147419103232BD + coalesce(9223372036854775808BD - doc_id, 0BD)")
    entries = (
        texts.withColumn("rank", rank.cast("decimal(38,0)"))
        .groupBy("bucket", "key", "squeezed")
        .agg(F.count("*").alias("group_size"), F.max("rank").alias("rank"))
    )
    behind = F.expr("rank % 36893488147419103232BD")
    return entries.select(
        "bucket",
        "key",
        F.sha2("squeezed", 256).alias("text_sha256"),
        F.when(behind > 0, F.expr("9223372036854775808BD") - behind).cast("long").alias("keep_id"),
        F.expr("rank div 36893488147419103232BD").cast("int").alias("keep_points"),
        "group_size",
    )


def exact_copies(docs: DataFrame, bucket_bytes: int = 128 << 20) -> DataFrame:
    """The decision on every document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    spark = docs.sparkSession
    folder = workspace.new_folder(spark, "text-index")
    _keyed(docs).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    depth, buckets = directory(texts, bucket_bytes)
    buckets.write.parquet(f"{folder}/directory")
    # Read from files, so Spark knows its size and broadcasts it only while it is small.
    buckets = spark.read.parquet(f"{folder}/directory").select("slot", "bucket")
    placed = texts.withColumn("slot", slot(depth)).join(buckets, "slot")
    index_entries(placed).repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(f"{folder}/entries")

    link = ["bucket", "key", "text_sha256"]
    found = placed.select("row", "doc_id", "n_points", *link).join(spark.read.parquet(f"{folder}/entries"), link)
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_points") == F.col("keep_points"))
    # Rows may repeat an id and its text; the first of them stays.
    first = found.where(best & (F.col("group_size") > 1)).groupBy(*link).agg(F.min("row").alias("row"))
    kept = (F.col("group_size") == 1) | F.col("stays").isNotNull()
    return found.join(first.select("row", F.lit(True).alias("stays")), "row", "left").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )
