"""Audit how far the sources of a corpus diverge in vocabulary, language by language.

A language keeps the terms that occur in enough of its documents.  The sorted terms get
lexicographic ordinals and become minimal transducers of at most ``terms_per_block``
terms each.  The texts are then streamed through these to count every kept term per
source: counts travel as ordinals instead of text, and equal values are ordered by
ordinal.  A vocabulary larger than ``pass_bytes`` takes several passes over the texts, so
no task ever holds more of it.

Shares are smoothed and scaled to integers, and all sums are exact.  Two sources differ by
a chi-squared distance over all kept terms.  Terms that only one source of a pair uses are
summed by their counts and terms that neither uses in one step, so only terms that both use
are joined.

Null text, language and source count as ''.  A source without kept terms is compared too,
with the smoothed share for every term.  Repeated rows count as separate documents.  An
empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loanlake.llm import transducer
from loanlake.llm.numbering import numbered
from loanlake.llm.words import LETTERS, word_blocks
from loanlake.sources import workspace

#: Counts a task holds before it hands them on.
HELD_COUNTS = 1 << 20
#: A term that a source never uses counts as this many occurrences, plus those it has.
SMOOTHING = 2
SCALE = 1_000_000_000

Batches = Iterator[pa.RecordBatch]


def document_counts(texts: DataFrame) -> DataFrame:
    """In how many documents of each ``lang`` a ``term`` occurs: ``n_documents``."""

    def handed_on(held: dict[str, Counter]) -> Batches:
        for lang, terms in held.items():
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])
        held.clear()

    def count(batches: Batches) -> Batches:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                distinct = set()
                for words in word_blocks(text.as_py(), LETTERS):
                    distinct.update(words)
                held[lang].update(distinct)
            if sum(map(len, held.values())) > HELD_COUNTS:
                yield from handed_on(held)
        yield from handed_on(held)

    counted = texts.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, term string, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n_documents"))


BLOCK_PARTS = ["first", "ends", "labels", "targets", "skipped"]


def vocabulary_blocks(terms: DataFrame, terms_per_block: int) -> DataFrame:
    """A transducer for each run of terms: ``lang``, ``start``, ``first_term``, its parts and ``n_bytes``.

    ``terms`` holds ``lang``, ``term`` and ``ordinal``, the place among all terms by language and term.
    """

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("ordinal")
        found = transducer.build(term.as_py().encode() for term in group["term"])
        parts = [bytes(getattr(found, part)) for part in BLOCK_PARTS]
        row = [group["lang"][0].as_py(), group["ordinal"][0].as_py(), group["term"][0].as_py(), *parts, sum(map(len, parts))]
        return pa.table([[value] for value in row], names=["lang", "start", "first_term", *BLOCK_PARTS, "n_bytes"])

    blocks = terms.groupBy("lang", F.expr(f"ordinal div {terms_per_block}").alias("block"))
    parts = ", ".join(f"{part} binary" for part in BLOCK_PARTS)
    return blocks.applyInArrow(build, f"lang string, start long, first_term string, {parts}, n_bytes long")


class Vocabulary:
    """The transducers of one pass, found by language and first term."""

    def __init__(self, blocks: list[Row]) -> None:
        self.starts: dict[str, list[bytes]] = defaultdict(list)
        self.blocks: dict[str, list[tuple[int, transducer.Transducer]]] = defaultdict(list)
        for b in sorted(blocks, key=lambda b: b["start"]):
            first, targets, skipped = (array("q", bytes(b[part])) for part in ("first", "targets", "skipped"))
            made = transducer.Transducer(first, bytes(b["ends"]), bytes(b["labels"]), targets, skipped)
            self.starts[b["lang"]].append(b["first_term"].encode())
            self.blocks[b["lang"]].append((b["start"], made))

    def ordinal(self, lang: str, word: bytes) -> int:
        """The ordinal of a word of a language, or -1 if it is not a kept term."""
        at = bisect_right(self.starts.get(lang, []), word) - 1
        if at < 0:
            return -1
        start, terms = self.blocks[lang][at]
        place = terms.ordinal(word)
        return start + place if place >= 0 else -1


def recounted(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    """Counts of kept terms per language and source, from streamed texts."""

    def handed_on(held: dict[tuple[str, str], Counter]) -> Batches:
        for (lang, source), terms in held.items():
            n = len(terms)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(terms), pa.int64()), pa.array(list(terms.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "ordinal", "n"])
        held.clear()

    def count(batches: Batches) -> Batches:
        held: dict[tuple[str, str], Counter] = defaultdict(Counter)
        for batch in batches:
            found: dict[tuple[str, str], Counter] = defaultdict(Counter)
            groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
            for group, text in zip(groups, batch["text"], strict=True):
                for words in word_blocks(text.as_py(), LETTERS):
                    found[group].update(words)
            # Every word passes through the transducers once per batch and language.
            ordinals: dict[str, dict[bytes, int]] = defaultdict(dict)
            for group, words in found.items():
                known, own = ordinals[group[0]], held[group]
                known.update((word, vocabulary.ordinal(group[0], word)) for word in words.keys() - known.keys())
                for word, n in words.items():
                    if (ordinal := known[word]) >= 0:
                        own[ordinal] += n
            if sum(map(len, held.values())) > HELD_COUNTS:
                yield from handed_on(held)
        yield from handed_on(held)

    return count


def passes(sizes: list[Row], pass_bytes: int) -> Iterator[tuple[int, int]]:
    """First and last ``start`` of consecutive blocks that fit ``pass_bytes`` together (or are a single block)."""
    first = last = held = None
    for start, n_bytes in sorted(tuple(s) for s in sizes):
        if held is None or held + n_bytes > pass_bytes:
            if held is not None:
                yield first, last
            first, held = start, 0
        last, held = start, held + n_bytes
    if held is not None:
        yield first, last


def _share(n: str, total: str, kept: str) -> Column:
    """The smoothed share of a term, scaled to an integer of at least 1."""
    return F.expr(f"1 + ({SCALE}BD * ({n} + {SMOOTHING})) div greatest({total} + {SMOOTHING} * {kept}, 1)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def pair_distances(counted: DataFrame, sources: DataFrame) -> DataFrame:
    """The distance of every two sources of a language: ``lang``, ``source``, ``item``, ``value``.

    ``counted`` holds ``lang``, ``source``, ``ordinal`` and ``p`` of the terms a source uses, with its
    ``unused`` share of a term it doesn't use; ``sources`` holds that once per source, with the
    language's number of ``kept`` terms.
    """
    a, b = sources.alias("a"), sources.alias("b")
    # A distance is the same both ways, so each pair is summed once, under its first source.
    pair = ["a.lang", F.least("a.source", "b.source").alias("source"), F.greatest("a.source", "b.source").alias("item")]
    same_lang = F.col("a.lang") == F.col("b.lang")
    neither = _distance("a.unused", "b.unused")
    # As if no source used any term; what follows corrects this for the terms that one or both use.
    none_used = a.join(b, same_lang & (F.col("a.source") < F.col("b.source"))).select(*pair, (F.col("a.kept") * neither).alias("value"))
    alike = counted.groupBy("lang", "source", "p", "unused").agg(F.count("*").alias("n")).alias("a")
    one = alike.join(b, same_lang & (F.col("a.source") != F.col("b.source"))).select(
        *pair, (F.col("n") * (_distance("a.p", "b.unused") - neither)).alias("value")
    )
    a, b = counted.alias("a"), counted.alias("b")
    both = a.join(b, (F.col("a.ordinal") == F.col("b.ordinal")) & (F.col("a.source") < F.col("b.source"))).select(
        *pair, (_distance("a.p", "b.p") - _distance("a.p", "b.unused") - _distance("a.unused", "b.p") + neither).alias("value")
    )
    sums = none_used.union(one).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    other_way = F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return sums.select("lang", F.inline(F.array(F.struct("source", "item", "value"), other_way)))


def source_divergence(
    docs: DataFrame,
    least_documents: int = 10,
    top_terms: int = 10,
    terms_per_block: int = 1 << 12,
    pass_bytes: int = 64 << 20,
) -> DataFrame:
    """Distances between sources and each source's most typical terms.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair``
    ranks the language's other sources by distance, the farthest first; part ``term``
    holds the ``top_terms`` terms that the source uses most beyond the language's share.
    """
    spark = docs.sparkSession
    folder = workspace.new_folder(spark, "divergence")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = document_counts(texts).where(F.col("n_documents") >= least_documents).select("lang", "term")
    numbered(kept, "ordinal", "lang", "term").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    vocabulary_blocks(terms, terms_per_block).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    texts.select("lang", "source").distinct().withColumns({"ordinal": F.lit(None).cast("long"), "n": F.lit(0).cast("long")}).write.parquet(f"{folder}/counts/0")
    written = [f"{folder}/counts/0"]
    for first, last in passes(blocks.select("start", "n_bytes").collect(), pass_bytes):
        vocabulary = Vocabulary(blocks.where(F.col("start").between(first, last)).collect())
        found = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
            recounted(vocabulary), "lang string, source string, ordinal long, n long"
        )
        written.append(f"{folder}/counts/{len(written)}")
        found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")).write.parquet(written[-1])
    counts = spark.read.parquet(*written)

    sizes = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(sizes, "lang", "left").fillna(0, ["kept"])
    sources = sources.withColumn("unused", _share("0", "total", "kept"))
    used = counts.where("ordinal is not null")
    # Written, as four joins and sums read the shares; in a file per core, as each row meets many sources there.
    shares = used.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total", "kept"))
    shares.repartition(spark.sparkContext.defaultParallelism, "ordinal").write.parquet(f"{folder}/shares")
    counted = spark.read.parquet(f"{folder}/shares")
    pairs = pair_distances(counted.select("lang", "source", "ordinal", "p", "unused"), sources)

    overall = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.first("kept").alias("kept"))
    usual = used.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(overall, "lang").select("ordinal", _share("n", "total", "kept").alias("q"))
    typical = counted.join(usual, "ordinal").where("p > q").select("lang", "source", "ordinal", _distance("p", "q").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    top = typical.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    named = top.join(terms.select("ordinal", "term"), "ordinal")
    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(farthest).alias("rank")).union(
        named.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )
