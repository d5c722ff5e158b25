"""Split documents into shards of near-equal bytes by histogram sort.

Rows are ordered by a 63-bit key: the checksum of the text, a hash of the ``doc_id``,
then bits of the row's position.  Equal texts lie together and yet a group of any size can
be split, whether or not its rows have ids of their own.
Splitters between shards are found by counting: each pass sums the exact bytes
between candidate boundaries over all partitions and keeps the gap that holds a
splitter, until no gap can shift a shard by more than the tolerance.  The driver
sees only those sums.  Rows are then exchanged once, by key range, and numbered.

A document's size is its UTF-8 bytes plus one; a null text has none and size 1.
Repeated rows are placed one by one.  An empty table gives an empty result; columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.sources import workspace

KEY_BITS = 63
PROBE_BITS = 9
#: Bits of the key that tell apart rows with equal text and id.
ROW_BITS = 10


def splitters(keyed: DataFrame, n_ranges: int, tolerance: float = 0.001) -> list[int]:
    """Keys at which ``n_ranges`` ranges of near-equal ``size`` begin, without the first.

    ``keyed`` holds ``key`` (0 to 2^63 - 1) and ``size``.  Each splitter leaves at most
    ``tolerance`` of a range's size on its wrong side, unless one key alone holds more.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    slack = tolerance * total / n_ranges
    wanted = {i: total * i / n_ranges for i in range(1, n_ranges)}
    found: dict[int, int] = {}
    # Open gaps of the key space, with the size below each: first all of it.
    width, below = KEY_BITS, {0: 0}
    while wanted:
        step = max(width - PROBE_BITS, 0)
        inside = F.shiftright("key", width).isin(list(below)) if width < KEY_BITS else F.lit(True)
        probes = keyed.where(inside).groupBy(F.shiftright("key", step).alias("gap")).agg(F.sum("size").alias("size"))
        gaps = sorted((r["gap"], r["size"]) for r in probes.collect())
        still: dict[int, int] = {}
        for parent, start in below.items():
            own = [(g, s) for g, s in gaps if width == KEY_BITS or g >> (width - step) == parent]
            ends = list(accumulate((s for _, s in own), initial=start))
            for i, at in list(wanted.items()):
                for (gap, size), end in zip(own, ends[1:], strict=True):
                    if end - size <= at < end:
                        if size <= slack or step == 0:
                            found[i] = gap + (end - at < at - end + size) << step
                            del wanted[i]
                        else:
                            still[gap] = end - size
                        break
        width, below = step, still
    return [found[i] for i in sorted(found)]


def byte_shards(docs: DataFrame, n_shards: int = 8, ranges_per_shard: int = 16) -> DataFrame:
    """The place of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Slots number a shard's rows from 0 in key order.  Each shard is sorted as
    ``ranges_per_shard`` separate ranges, so no task sees a whole shard.
    """
    spark = docs.sparkSession
    folder = workspace.new_folder(spark, "shard-keys")
    text = F.coalesce("text", F.lit(""))
    of_id = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id"), 33 + ROW_BITS), ROW_BITS)
    of_row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn(
        "key", F.shiftleft("text_crc32", 31).bitwiseOR(of_id).bitwiseOR(of_row)
    ).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    starts = splitters(keyed, n_shards * ranges_per_shard)
    begun = F.array(*[F.lit(s) for s in starts]).cast("array<long>")
    ranged = keyed.withColumn("range", F.size(F.filter(begun, lambda s: s <= F.col("key")))).withColumn(
        "shard", F.expr(f"int(range div {ranges_per_shard})")
    )
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("shard", "range")
        .agg(F.count("*").alias("n"))
        .select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    in_range = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    return (
        ranged.withColumn("place", F.row_number().over(in_range) - 1)
        .join(F.broadcast(offsets), "range")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))
    )
