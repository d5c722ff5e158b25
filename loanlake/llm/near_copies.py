"""Group near copies: order min-hash finds candidates, banded alignment verifies them.

A text is its sequence of words, lower-cased.  Every run of five words is a k-mer,
labelled with its number of occurrences so far, so all labels of a text differ.
Each of ``N_SKETCHES`` hash functions picks a text's ``SKETCH_SIZE`` smallest labels and
keeps them in text order: texts that agree in one sketch share words in the same
order, as texts a few edits apart do.  Candidates are then aligned word by word: they
are near copies if the longest run of words that both have in order, within the band
that the threshold allows, makes up ``least_similarity`` of the words of either.  One
edited word spoils five k-mers, but only one word of an alignment.

Texts with the same words are one class from the start, so copies are never
compared.  Words, by occurrence, that no other candidate has can't match anything: they
rule out classes and pairs by counting alone.  In each bucket of equal sketches the hub is
the class with fewest such words of its own, the most typical of them.  Each class
is compared with one of its hubs first, then with those it is still apart from, and
only what is left with the rest of the bucket, where parity bits of the words rule
out most pairs that differ too much.  None of these bounds ever rules out a similar
pair, so every two similar classes that share a sketch end up together, without
listing all pairs of a large group.

Texts of fewer than five words are one k-mer; all empty and null texts are one
class.  Rows are told apart by their text, not by ``doc_id``, which may be null or
repeated: each row is in the group of its own text, and one row of each group stays,
that with the smallest ``doc_id`` (a null comes last).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.sources import workspace

K = 5
N_SKETCHES = 24
SKETCH_SIZE = 4
NO_ID = (1 << 63) - 1
#: 64-bit words of a text's parity bits.
PARITY_WORDS = 16
#: Labels hashed at once.
BLOCK = 1 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)
OCCURRENCE_BITS = np.uint64(16)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _PRIME
    return x ^ x >> np.uint64(29)


def _occurrences(codes: np.ndarray) -> np.ndarray:
    """How often each code has come before."""
    order = np.argsort(codes, kind="stable")
    new = np.concatenate([[True], np.diff(codes[order]) != 0])[: len(codes)]
    places = np.arange(len(codes))
    occurrence = np.empty(len(codes), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return occurrence


def labels(text: str | None) -> np.ndarray:
    """Hashes of a text's k-mers in order, each labelled with its occurrence."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(K, len(words))
    grams = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        grams = _mixed(grams * np.uint64(31) + codes[i : len(codes) - size + 1 + i])
    return _mixed(grams + _occurrences(grams) * _PRIME)


def sketches(marks: np.ndarray) -> np.ndarray:
    """One hash per sketch of a labelled text."""
    seeds = _mixed(np.arange(1, N_SKETCHES + 1, dtype=np.uint64))
    size = min(SKETCH_SIZE, len(marks))
    chosen = np.empty((N_SKETCHES, size), np.int64)
    step = max(1, BLOCK // max(len(marks), 1))
    for i in range(0, N_SKETCHES, step):
        drawn = _mixed(marks[None, :] ^ seeds[i : i + step, None])
        chosen[i : i + step] = np.argpartition(drawn, size - 1, axis=1)[:, :size]
    chosen.sort(axis=1)
    out = seeds.copy()
    for place in range(size):
        out = _mixed(out + marks[chosen[:, place]])
    return out


def marks(text: str | None) -> np.ndarray:
    """Hashes of a text's words in order; the last ``OCCURRENCE_BITS`` number a word's occurrences."""
    words = (text or "").lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> OCCURRENCE_BITS
    return (codes << OCCURRENCE_BITS) + np.minimum(_occurrences(codes), (1 << int(OCCURRENCE_BITS)) - 1)


def common_in_order(a: list[int], b: list[int], band: int) -> int:
    """Words that two texts have in common in the same order, shifted by ``band`` places or little more.

    The bits of ``free`` are the words of ``a`` at which the longest common run does not
    grow.  A block of ``b`` is compared with the part of ``a`` inside the band only.
    """
    free, step = (1 << len(a)) - 1, max(band, 64)
    for start in range(0, len(b), step):
        low, high = max(start - band, 0), min(start + step + band, len(a))
        if low >= high:
            break
        places: dict[int, int] = {}
        for i, code in enumerate(a[low:high]):
            places[code] = places.get(code, 0) | 1 << i
        inside = (1 << (high - low)) - 1
        part = free >> low & inside
        for code in b[start : start + step]:
            if matching := part & places.get(code, 0):
                part = (part + matching | part - matching) & inside
        free = free & ~(inside << low) | part << low
    return len(a) - free.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words aligned in order over all words of two texts' ``marks``; 0 where it must be below ``least``."""
    total = len(a) + len(b)
    wanted = least / (1 + least) * total - 1e-9
    if min(len(a), len(b)) < wanted or len(np.intersect1d(a, b)) < wanted:
        return 0.0
    a, b = (text.view(np.uint64) >> OCCURRENCE_BITS for text in (a, b))
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    start = int(differ[0]) if len(differ) else shorter
    common = start + common_in_order(a[start:].tolist(), b[start:].tolist(), int(total - 2 * wanted) + 1)
    return common / (total - common)


def _sketched(texts: pa.Array) -> pa.Array:
    """A digest of each text's words, and its sketches."""
    digests, found = [], []
    for text in texts:
        text = text.as_py() or ""
        digests.append(xxhash.xxh3_128_hexdigest(" ".join(text.lower().split())))
        marks = labels(text)
        found.append(sketches(marks).view(np.int64) if len(marks) else np.empty(0, np.int64))
    ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found or [np.empty(0, np.int64)])))
    return pa.StructArray.from_arrays([pa.array(digests, pa.string()), lists], ["digest", "sketches"])


def parity(marks: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of labels fall on them.

    What two texts share cancels out, so they differ in at least as many labels as bits.
    """
    odd = np.bincount((marks % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _labelled(texts: pa.Array) -> pa.Array:
    """The marks of each text's words, and their parity bits."""
    found = [marks(text.as_py()) for text in texts]
    ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64)))
    # Mixed, as the low bits of a mark are the same for most words.
    bits = np.concatenate([parity(_mixed(own)) for own in found] or [np.empty(0, np.int64)])
    starts = pa.array(np.arange(len(found) + 1) * PARITY_WORDS, pa.int32())
    return pa.StructArray.from_arrays([lists, pa.ListArray.from_arrays(starts, pa.array(bits))], ["labels", "parity"])


def _similar(a: Column, b: Column, least: float) -> Column:
    @F.arrow_udf("boolean")
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(left, right, strict=True))
        return pa.array([similarity(x, y, least) >= least - 1e-9 for x, y in pairs], pa.bool_())

    return verify(a, b)


def _may_match(a: str, b: str, least: float) -> Column:
    """Whether two classes can be similar, given their labels (``n``) and those only they have (``own``)."""
    a, b = F.col(a), F.col(b)
    common = F.least(a["n"] - a["own"], b["n"] - b["own"])
    return common >= F.greatest(a["n"] + b["own"], b["n"] + a["own"]) * least - 1e-6


def _few_differ(a: str, b: str, total: Column, least: float) -> Column:
    """Whether the parity bits of two classes with ``total`` labels allow them to be similar."""
    differing = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_WORDS))
    return differing <= total * (1 - least) / (1 + least) + 1e-6


class _Tables:
    """Tables of one run, each written once to the shared working folder."""

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        self.folder = workspace.new_folder(self.spark, "near-copies")
        self.n = 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.n += 1
        table.write.parquet(f"{self.folder}/{self.n}")
        return self.spark.read.parquet(f"{self.folder}/{self.n}")


def components(edges: DataFrame, tables: _Tables) -> DataFrame:
    """The smallest node connected with each node of ``a``-``b`` edges: ``node``, ``root``.

    Every pass takes the smallest root next to each node, then that root's own;
    passes follow the logarithm of the longest path, more or less.
    """
    both = tables.keep(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    roots = tables.keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        next_to = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("seen"))
        lowered = roots.join(next_to, F.col("node") == F.col("a")).select("node", "root", F.least("root", "seen").alias("low"))
        above = roots.select(F.col("node").alias("low"), F.col("root").alias("top"))
        jumped = tables.keep(lowered.join(above, "low").select("node", F.col("root").alias("was"), F.least("low", "top").alias("root")))
        roots = jumped.select("node", "root")
        if jumped.where("root < was").isEmpty():
            return roots


def _identity() -> list[Column]:
    """``id`` and ``key``, a digest of the text: rows that agree in both are interchangeable."""
    key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), key.alias("key")]


def _grouped(docs: DataFrame, least_similarity: float) -> DataFrame:
    """For every row its ``id`` and ``key``, the ``root`` that names its group, and the group's ``size`` and ``first`` row."""
    tables = _Tables(docs)
    sketched = F.arrow_udf(_sketched, "digest string, sketches array<long>")
    numbered = docs.select(*_identity(), F.monotonically_increasing_id().alias("row"), sketched("text").alias("s"))
    members = tables.keep(numbered.select("id", "key", "row", "s.digest", "s.sketches"))
    # A class is named by the number of one of its rows, which no other class can have.
    one = F.min(F.struct("row", "id", "key")).alias("one")
    classes = tables.keep(
        members.groupBy("digest").agg(one, F.first("sketches").alias("sketches")).select("digest", F.col("one.row").alias("node"), "one.id", "one.key", "sketches")
    )
    bucket = ["sketch", "value"]

    def crowded(rows: DataFrame) -> DataFrame:
        """Rows of the buckets that hold more than one class."""
        many = rows.groupBy(bucket).agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
        return rows.join(many.select(bucket), bucket)

    in_bucket = crowded(classes.select("node", F.posexplode("sketches").alias(*bucket)))
    candidates = tables.keep(classes.select("node", "id", "key").join(in_bucket.select("node").distinct(), "node"))
    texts = docs.select(*_identity(), "text").join(candidates, ["id", "key"]).dropDuplicates(["id", "key"])
    labelled = F.arrow_udf(_labelled, "labels array<long>, parity array<long>")
    marked = tables.keep(texts.select("node", labelled("text").alias("m")).select("node", "m.*"))
    single = marked.select("node", F.explode("labels").alias("label")).groupBy("label").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    own = single.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    counted = marked.join(own, "node", "left").select("node", F.size("labels").alias("n"), F.coalesce("own", F.lit(0)).alias("own"))
    likely = counted.where(F.col("own") <= F.col("n") * (1 - least_similarity) + 1e-6)
    buckets = tables.keep(crowded(in_bucket.join(likely, "node")).select(*bucket, F.struct("own", "node", "n").alias("member")))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = tables.keep(pairs.distinct())
        left, right = marked.toDF("a", "left", "left_parity"), marked.toDF("b", "right", "right_parity")
        few = _few_differ("left_parity", "right_parity", F.size("left") + F.size("right"), least_similarity)
        near = _similar(F.col("left"), F.col("right"), least_similarity)
        return tables.keep(pairs.join(left, "a").join(right, "b").where(few & near).select("a", "b"))

    def rooted(nodes: DataFrame, node: str, root: str, known: DataFrame | None = None) -> DataFrame:
        found = (roots if known is None else known).select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        joined = nodes.join(found, F.col(node) == F.col("_node"), "left")
        return joined.withColumn(root, F.coalesce("_root", node)).drop("_node", "_root")

    def merged(links: DataFrame) -> DataFrame:
        """``roots`` once the groups at both ends of every link are one.

        Many links between the same two groups count once, so a large group costs no more than a small one.
        """
        if links.isEmpty():
            return roots
        ends = rooted(rooted(links, "a", "a_root"), "b", "b_root").where("a_root != b_root")
        tops = components(ends.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")), tables)
        moved = rooted(roots, "root", "top", tops).select("node", F.col("top").alias("root"))
        return tables.keep(moved.union(tops).distinct())

    def apart_from_hub(rows: DataFrame) -> DataFrame:
        """Members not yet grouped with the most typical member of their bucket."""
        placed = rooted(rows, "member.node", "root")
        hubs = placed.groupBy(bucket).agg(F.min(F.struct("member", "root")).alias("hub"))
        both = placed.join(hubs, bucket).where(F.col("root") != F.col("hub.root"))
        return tables.keep(both.select(*bucket, "member", "root", F.col("hub.member").alias("hub")))

    def hub_pairs(rows: DataFrame) -> DataFrame:
        likely_pairs = rows.where(_may_match("member", "hub", least_similarity))
        return likely_pairs.select(F.col("member.node").alias("a"), F.struct("hub.own", "hub.node").alias("hub"))

    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    # The same few hubs lead most buckets of a large group, so one comparison each joins most of it.
    first = hub_pairs(apart_from_hub(buckets)).groupBy("a").agg(F.min("hub").alias("hub"))
    roots = merged(verified(first.select("a", F.col("hub.node").alias("b"))))
    roots = merged(verified(hub_pairs(apart_from_hub(buckets)).select("a", F.col("hub.node").alias("b"))))
    apart = apart_from_hub(buckets).select(*bucket, F.col("member").alias("x"), F.col("root").alias("x_root"))
    others = rooted(buckets.join(apart.select(bucket).distinct(), bucket), "member.node", "root")
    traits = classes.select("node", "sketches").join(marked.select("node", "parity"), "node")
    apart = apart.join(traits.toDF("x_node", "x_sketches", "x_parity"), F.col("x.node") == F.col("x_node"))
    others = others.join(traits, F.col("member.node") == F.col("node"))
    first_shared = F.array_position(F.zip_with("x_sketches", "sketches", lambda x, y: x == y), True) == F.col("sketch") + 1
    few = _few_differ("x_parity", "parity", F.col("x.n") + F.col("member.n"), least_similarity)
    may_match = _may_match("x", "member", least_similarity) & few & first_shared
    still = apart.join(others, bucket).where((F.col("x_root") != F.col("root")) & may_match)
    roots = merged(verified(still.select(F.least("x.node", "member.node").alias("a"), F.greatest("x.node", "member.node").alias("b"))))

    named = rooted(members.select("id", "key", "row", "digest").join(classes.select("digest", "node"), "digest"), "node", "root")
    groups = named.groupBy("root").agg(F.count("*").alias("size"), F.min(F.struct("id", "key", "row")).alias("first"))
    return named.select("id", "key", "row", "root").join(groups, "root")


def near_copies(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The group of every row: ``doc_id``, ``group_id``, ``group_size``, ``kept``.

    ``group_id`` is the smallest ``doc_id`` of the group, that of the one row that stays.
    Groups can only share it where different texts share a ``doc_id`` or have none.
    """
    real = [F.when(F.col(c) != NO_ID, F.col(c)).alias(n) for c, n in (("id", "doc_id"), ("first.id", "group_id"))]
    kept = F.col("row") == F.col("first.row")
    return _grouped(docs, least_similarity).select(*real, F.col("size").alias("group_size"), kept.alias("kept"))


def without_near_copies(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay: one of each group, unchanged."""
    grouped = _grouped(docs.select("doc_id", "text"), least_similarity)
    stay = grouped.where(F.col("row") == F.col("first.row")).select("id", "key")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    same = Window.partitionBy("id", "key").orderBy("id")
    single = docs.select(*_identity(), row).withColumn("nth", F.row_number().over(same)).where("nth = 1")
    return single.join(stay, ["id", "key"], "left_semi").select("row.*")
