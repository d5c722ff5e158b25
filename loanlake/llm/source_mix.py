"""Mix document sources to target weights with capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` passes over its words; what a capped source cannot
take is shared again among the others by weight.  A source's target is then
met with whole repetitions of all its documents plus one fractional
repetition: documents in a seeded random order until the words suffice, the
last one only in part.  With ``whole_documents`` no text is cut: the last one is taken
whole or not at all, whichever comes closer to the target.

Sizes are words: runs of anything but space, tab, newline, vertical tab, form
feed and carriage return.  A null or blank text has size 0 and is never taken.
A null source is a source of its own and comes last.  Rows repeated in the
input are mixed as separate rows with the same draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.sources import workspace

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 63
CELL_BITS = 12
#: Join keys that the documents of one source are spread over.
SOURCE_PARTS = 1024


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Words each source gives to the mix.

    ``sources`` holds one row per source: ``source``, ``source_size``.  Weights
    repeat over the sources in code point order, null last.  The mix has
    ``share`` times all words, or less where every source is at its cap.  Adds
    ``target``.  The windows below see one row per source, never documents.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.select(
        "source",
        "source_size",
        F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights)) + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
    )
    # Filling water over sources in order of cap per weight: each reaches its cap
    # before any later one, so the level follows from running sums.
    full_at = F.col("cap") / F.col("weight")
    filling = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(share)
    levels = weighed.withColumn("level", (total - capped) / open_weight).withColumn("full_at", full_at)
    water = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(water * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _measured(docs: DataFrame, seed: int, drawn_by: tuple[str, ...]) -> DataFrame:
    """Rows packed beside their source, size and seeded draw, so that no input column can clash."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *drawn_by), 64 - DRAW_BITS)
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        draw.alias("draw"),
    )


def _cut_points(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repetitions, and the draw up to which documents are taken once more.

    The words below a draw are summed over cells of equal width first; only the
    cell that holds the cut is then searched row by row, 1/4096 of a source.
    """
    cell = F.shiftright("draw", DRAW_BITS - CELL_BITS)
    cells = measured.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("words"))
    needs = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).alias("whole"),
    ).withColumn("need", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("cell")
    found = (
        cells.withColumn("upto", F.sum("words").over(running))
        .join(needs.select("of", "need"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("words") < F.col("need")))
        .select("of", F.col("cell").alias("cut_cell"), (F.col("need") - F.col("upto") + F.col("words")).alias("rest"))
    )
    in_cell = (
        measured.select("source", "size", "draw")
        .join(found, F.col("source").eqNullSafe(F.col("of")) & (cell == F.col("cut_cell")))
        .groupBy("of", "rest", "draw")
        .agg(F.sum("size").alias("tied"))
    )
    by_draw = Window.partitionBy("of").orderBy("draw")
    cuts = (
        in_cell.withColumn("upto", F.sum("tied").over(by_draw))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("tied") < F.col("rest")))
        .select(
            F.col("of").alias("cut_of"),
            F.col("draw").alias("cut"),
            "tied",
            (F.col("rest") - F.col("upto") + F.col("tied")).alias("part"),
        )
    )
    return needs.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of", "need")


def planned_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    whole_documents: bool = False,
) -> DataFrame:
    """How many words the mix takes from each document.

    Needs columns ``doc_id``, ``text`` and ``source``.  Returns one row per input
    row: ``row`` (the input row), ``size``, ``source_size``, ``target`` (words
    the source gives) and ``taken`` (words taken from this row, repeats counted).
    A source's ``taken`` sum to its rounded target; rows that share the draw at
    the cut split the last words, so that sum can then fall short by their
    number.  The same rows and seed give the same mix.

    With ``whole_documents``, ``taken`` is a multiple of ``size`` and the sum is only near
    the target.  The text then takes part in the draw, so that documents without an id of
    their own are drawn one by one; only rows equal in id and text are taken together.
    """
    spark = docs.sparkSession
    folder = workspace.new_folder(spark, "source-mix")
    drawn_by = ("doc_id", "text") if whole_documents else ("doc_id",)
    _measured(docs, seed, drawn_by).select("source", "size", "draw").write.parquet(folder)
    sizes = spark.read.parquet(folder)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _cut_points(sizes, source_targets(sources, weights, share, max_epochs))
    at_cut = "if(2 * part >= tied, size, 0)" if whole_documents else "size * part div tied"
    extra = (
        F.when(F.col("draw") < F.col("cut"), F.col("size"))
        .when(F.col("draw") == F.col("cut"), F.expr(at_cut))
        .otherwise(0)
    )
    # Rows meet their source's plan under one of many keys, so that a source holding most rows is no single task.
    spread = plan.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))))
    part_of_source = (F.col("draw") % SOURCE_PARTS).cast("int")
    return (
        _measured(docs, seed, drawn_by)
        .join(spread, F.col("source").eqNullSafe(F.col("of")) & (part_of_source == F.col("of_part")))
        .select("row", "size", "source_size", "target", (F.col("size") * F.col("whole") + extra).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    The document at a source's cut comes once with only its first words, up to
    the end of the last word taken; where the table has ``n_chars``, it follows.
    With ``whole_documents=True`` every text is whole.
    """
    planned = planned_mix(docs, **options).where("taken > 0")
    copies = F.expr(
        "concat(array_repeat(0L, int(taken div size)), filter(array(taken % size), part -> part > 0))"
    )
    repeated = planned.select("row", F.explode(copies).alias("words"))
    runs = F.regexp_extract_all(F.col("row.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first_words = F.array_join(F.slice(runs, F.lit(1), F.col("words").cast("int")), "")
    cut = {"text": first_words, "n_chars": F.char_length(first_words)}
    return repeated.select(
        *[
            F.when(F.col("words") > 0, cut[c].cast(docs.schema[c].dataType)).otherwise(F.col("row")[c]).alias(c)
            if c in cut
            else F.col("row")[c].alias(c)
            for c in docs.columns
        ]
    )
