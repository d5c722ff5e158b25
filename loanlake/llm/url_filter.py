"""Decide by its URL whether a page may be read: rules first, then a learned filter.

A rule names a host, a path prefix and a verdict, and holds for the host and all its
subdomains; the longest rule that fits decides.  Every other URL is judged by a logistic
regression over hashed runs of characters of its host and its path, trained from a small
table of labelled URLs (``labelled_urls.csv`` has invented examples of both kinds).

The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
lower-cased; the path follows it up to ``?`` or ``#``.  Both are empty for a null URL and one
without ``://``; such a URL is left to the learned filter, whose verdict is then that of an
unknown site.  Repeated rows are judged alike, an empty table gives an empty result, and
other columns stay out of the way.
"""

from __future__ import annotations

import csv
from importlib import resources
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Lengths of the runs of characters that the filter looks at.
RUNS = (3, 4, 5)
N_SLOTS = 1 << 14
#: Host, path prefix and verdict.
Rule = tuple[str, str, str]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of labelled URLs that comes with the library: ``url``, ``verdict``."""
    text = (resources.files("loanlake.llm") / "labelled_urls.csv").read_text()
    return spark.createDataFrame(list(csv.reader(text.splitlines()))[1:], "url string, verdict string")


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _characters(urls: DataFrame) -> DataFrame:
    """Adds the characters of ``host`` and ``path``, with a mark at both ends; all digits look alike."""
    marked = {part: F.concat(F.lit("^"), F.translate(part, "123456789", "0" * 9), F.lit("$")) for part in ("host", "path")}
    return urls.withColumns({f"{part}_characters": F.split(text, "") for part, text in marked.items()})


def learn_filter(labelled: DataFrame) -> PipelineModel:
    """Fit the filter to ``url`` and ``verdict``, a table small enough for one task."""
    stages, slots = [], []
    for part in ("host", "path"):
        for size in RUNS:
            runs = NGram(n=size, inputCol=f"{part}_characters", outputCol=f"{part}_{size}")
            slots.append(f"{part}_{size}_slots")
            stages += [runs, HashingTF(numFeatures=N_SLOTS, binary=True, inputCol=runs.getOutputCol(), outputCol=slots[-1])]
    model = LogisticRegression(labelCol="blocked", regParam=0.01)
    urls = labelled.select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), (F.col("verdict") == BLOCK).cast("double").alias("blocked")
    )
    # One task sums the gradients in one order, so that a rerun learns the same weights.
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=slots, outputCol="features"), model]).fit(_characters(urls).coalesce(1))


def fitting_rule(rules: list[Rule]) -> Column:
    """The longest of the rules that fits ``host`` and ``path``, as a struct; null if none does."""
    if not rules:
        return F.lit(None).cast("struct<host:string,path:string,verdict:string>")
    longest_first = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)]) for rule in longest_first])

    def fits(rule: Column) -> Column:
        same_site = (F.col("host") == rule["host"]) | F.endswith("host", F.concat(F.lit("."), rule["host"]))
        return same_site & F.startswith("path", rule["path"])

    return F.get(F.filter(table, fits), F.lit(0))


def judged(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """Each row of ``pages`` as ``row``, with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``score`` is the learned probability that the URL should be blocked, also where a rule decides.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    urls = pages.select(row, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(_characters(urls).withColumn("fitting", fitting_rule(rules)))
    score = F.get(vector_to_array("probability"), F.lit(1)).alias("score")
    learned = F.when(F.col("prediction") == 1, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return scored.select(
        "row",
        "host",
        "path",
        F.concat("fitting.host", "fitting.path").alias("rule"),
        F.coalesce("fitting.verdict", learned).alias("verdict"),
        score,
    )
