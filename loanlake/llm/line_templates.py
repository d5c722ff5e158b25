"""Drop lines whose template recurs across documents, with a fixed-depth template tree.

A line's path in the tree is its number of words, its first words and the rest of it in
``SEGMENTS`` parts.  Words with a digit are variable fields and match each
other; besides, any one of those parts may vary, so dates, counters, names or
titles do not keep boilerplate apart.  Lines that agree in all else share a
template.  A short line (below ``HOLE_FROM`` words) has no part to spare.  The words that
are neither a field nor in the part that varies must be most of the line; rows of a
table, made of numbers for the most part, are therefore only compared word for word.

A line that recurs word for word in two documents is dropped, however short.  A
template that joins different lines needs enough documents for its length besides:
words times documents must reach ``least_evidence``, since a few words can
agree by chance.  Blank lines part paragraphs and always stay.  The document with the
smallest ``doc_id`` keeps its lines (a null id comes last); from all others they
are dropped.  A text left without lines is empty; null texts stay null.  Rows
that repeat a ``doc_id`` are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.sources import workspace

LEADING = 3
SEGMENTS = 5
HOLE_FROM = LEADING + SEGMENTS
FIELD = "<*>"
NO_ID = (1 << 63) - 1


def templates(line: str, least_evidence: int) -> dict[int, int]:
    """The hashes of all templates a line fits, each with the evidence that one document gives.

    The line word for word is a template too, for which any two documents are enough.  It
    is left out where the line is so long that they are enough for its other templates.
    """
    words = line.split()
    n = len(words)
    if not n:
        return {}
    exact = {xxhash.xxh3_64_intdigest(" ".join(words), 1) >> 1: least_evidence}
    fields = [False] * n
    if any(map(str.isdigit, line)):
        fields = [any(map(str.isdigit, w)) for w in words]
        words = [FIELD if field else w for w, field in zip(words, fields, strict=True)]
    n_fixed = n - sum(fields)
    if n < HOLE_FROM:
        joins_others = n_fixed < n < 2 * n_fixed
        return exact | {xxhash.xxh3_64_intdigest(" ".join(words)) >> 1: n} if joins_others else exact
    cuts = [LEADING + (n - LEADING) * i // SEGMENTS for i in range(SEGMENTS + 1)]
    spans = list(zip(cuts, cuts[1:], strict=False))
    lead = f"{n} {' '.join(words[:LEADING])}"
    hashes = [xxhash.xxh3_64_hexdigest(" ".join(words[a:b])) for a, b in spans]
    fits = {
        xxhash.xxh3_64_intdigest(" ".join([lead, *hashes[:i], FIELD, *hashes[i + 1 :]])) >> 1: n
        for i, (a, b) in enumerate(spans)
        if 2 * (n_fixed - fields[a:b].count(False)) > n
    }
    return fits if fits and 2 * n >= least_evidence else exact | fits


def _templates_of(batches: Iterator[pa.RecordBatch], least_evidence: int) -> Iterator[pa.RecordBatch]:
    """Each document's distinct templates with the evidence it gives for them."""
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            found: dict[int, int] = {}
            for line in set((text.as_py() or "").split("\n")):
                found.update(templates(line, least_evidence))
            if found:
                columns = [pa.array([doc_id] * len(found), pa.int64()), pa.array(found, pa.int64()), pa.array(found.values(), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "template", "evidence"])


def _without(texts: pa.Array, dropped: pa.Array, least_evidence: int) -> pa.Array:
    """Texts without the lines that fit a dropped template, and how many those were."""
    kept, counts = [], []
    for text, own in zip(texts, dropped, strict=True):
        text, drop = text.as_py(), set(own.as_py() or ())
        lines = text.split("\n") if text else []
        rest = [x for x in lines if drop.isdisjoint(templates(x, least_evidence))] if drop else lines
        kept.append("\n".join(rest) if drop else text)
        counts.append(len(lines) - len(rest))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int32())], ["text", "n_dropped"])


def recurring_lines(docs: DataFrame, least_evidence: int = 24) -> DataFrame:
    """For each document that loses lines: ``id`` and the ``dropped`` templates."""
    spark = docs.sparkSession
    folder = workspace.new_folder(spark, "line-templates")
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    templates_of = partial(_templates_of, least_evidence=least_evidence)
    docs.select(ids, "text").mapInArrow(templates_of, "doc_id long, template long, evidence int").write.parquet(folder)
    seen = spark.read.parquet(folder)
    recurring = (
        seen.groupBy("template")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("evidence").alias("evidence"))
        .where((F.col("first") < F.col("last")) & (F.col("n") * F.col("evidence") >= least_evidence))
        .select("template", "first")
    )
    return (
        seen.join(recurring, "template")
        .where(F.col("doc_id") > F.col("first"))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_set("template").alias("dropped"))
    )


def without_recurring_lines(docs: DataFrame, least_evidence: int = 24) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``text`` after the drop and ``n_dropped`` lines."""
    drops = recurring_lines(docs, least_evidence)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
    )

    @F.arrow_udf("text string, n_dropped int")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        return _without(texts, dropped, least_evidence)

    cleaned = rows.join(drops, "id", "left").select("row", without("row.text", "dropped").alias("cleaned"))
    return cleaned.select("row", "cleaned.text", "cleaned.n_dropped")


def deduplicated_lines(docs: DataFrame, least_evidence: int = 24) -> DataFrame:
    """``docs`` with recurring lines dropped from ``text``; ``n_chars``, where there is one, follows."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text")}
    cleaned = without_recurring_lines(docs, least_evidence)
    return cleaned.select(*[new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])
