"""Exact top-k search by inner product over norm-sorted vectors.

Queries are dealt into groups and candidates into slices; each pair of the two
meets in one task, so the work spreads evenly and no task holds all vectors.
Within a slice, candidates come by descending length.  A query is done as soon
as its length times the next candidate's cannot reach its k-th best score.  What
remains is first scored on a few leading coordinates of an SVD rotation, which
carry most of the length; by Cauchy-Schwarz the rest adds at most the product of
the residual lengths, and only pairs that may still enter the top k are scored
in full.  Scores are exact integers.

Components are multiplied by 256 and rounded down.  Vectors that are null, or
hold null or non-finite components, take no part; shorter vectors count as
padded with zeros.  Rows without a ``vec_id`` take no part either, as no result could
name them.  Ties go to the smaller ``vec_id``.  A query never matches rows with its own
``vec_id``; other columns are ignored.  An empty table gives an empty result.
Components must stay below 2^22 after scaling, so that sums of products are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.sources import workspace

SCALE = 256
#: Leading coordinates scored before the rest are bounded.
HEAD = 16
#: Candidates scored together at most; the first block is small, to find a threshold early.
FIRST_BLOCK, BLOCK = 64, 2048
#: Allows for rounding in the rotated sums, relative to the product of the lengths.
SLACK = 1e-9


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the scaled ``vector`` of rows that take part."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), components.alias("vector")
    )


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A list array as rows of ``width``, padded with zeros."""
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal columns along which all vectors are longest first: right singular vectors of the whole table."""

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            total += rows.T @ rows
        cells = [pa.array(np.arange(width * width)), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(cells, ["cell", "part"])

    parts = vectors.select("vector").mapInArrow(gram, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("part"))
    cells = parts.toArrow()
    total = np.zeros(width * width)
    total[cells["cell"].to_numpy()] = cells["part"].to_numpy()
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class Search:
    """The best ``k`` candidates so far of a group of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.turn, self.k = ids, vectors, turn, k
        self.head, self.tail, self.length = self._turned(vectors)
        self.best = np.empty((0, 3), np.int64)  # query's index, score, vec_id
        self.least = np.full(len(ids), -np.inf)  # k-th best score

    def _turned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = vectors @ self.turn
        return turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1), np.linalg.norm(vectors, axis=1)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Score a block of candidates, none longer than any before it; False if no later one can matter."""
        head, tail, length = self._turned(vectors)
        room = SLACK * self.length * length[0] + SLACK
        active = np.flatnonzero(self.length * length[0] + room >= self.least)
        if not len(active):
            return False
        bound = self.head[active] @ head.T + np.outer(self.tail[active], tail) + room[active, None]
        near, of = np.nonzero(bound >= self.least[active, None])
        near = active[near]
        other = self.ids[near] != ids[of]
        near, of = near[other], of[other]
        if not len(near):
            return True
        scores = np.concatenate(
            [
                np.einsum("ij,ij->i", self.vectors[near[i : i + BLOCK * 32]], vectors[of[i : i + BLOCK * 32]])
                for i in range(0, len(near), BLOCK * 32)
            ]
        )
        good = scores >= self.least[near]
        found = np.stack([near[good], scores[good].astype(np.int64), ids[of[good]]], axis=1)
        both = np.concatenate([self.best, found])
        both = both[np.lexsort((both[:, 2], -both[:, 1], both[:, 0]))]
        starts = np.searchsorted(both[:, 0], np.arange(len(self.ids) + 1))
        self.best = both[np.arange(len(both)) - starts[both[:, 0]] < self.k]
        full = np.flatnonzero(np.diff(starts) >= self.k)
        self.least[full] = both[starts[full] + self.k - 1, 1]
        return True

    def result(self) -> pa.RecordBatch:
        columns = [pa.array(self.ids[self.best[:, 0]]), pa.array(self.best[:, 2]), pa.array(self.best[:, 1])]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def _search(turn: np.ndarray, k: int):
    """Search sorted partitions: for each task, its queries, then its candidates by descending length."""
    width = len(turn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, queries, search = None, [], None
        size, done = FIRST_BLOCK, False
        for batch in batches:
            at = 0
            tasks = batch["task"].to_numpy()
            wanted = batch["is_query"].to_numpy(zero_copy_only=False)
            while at < len(tasks):
                if tasks[at] != task:
                    if search:
                        yield search.result()
                    task, queries, search, size, done = tasks[at], [], None, FIRST_BLOCK, False
                same = (tasks[at:] == task) & (wanted[at:] == wanted[at])
                n = min(len(same) if same.all() else int(same.argmin()), size)
                ids, part = batch["vec_id"].to_numpy()[at : at + n], batch["vector"].slice(at, n)
                if wanted[at]:
                    queries.append((ids, _matrix(part, width)))
                elif queries and not done:
                    if not search:
                        search = Search(*(np.concatenate(x) for x in zip(*queries, strict=True)), turn, k)
                    done = not search.add(ids, _matrix(part, width))
                    size = min(2 * size, BLOCK)
                at += n
        if search:
            yield search.result()

    return run


def exact_top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, group_size: int = 1024, slice_size: int = 16384
) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  A query
    with fewer than ``k`` other vectors gets them all.  ``group_size`` queries meet
    ``slice_size`` candidates in a task, more or less.
    """
    spark = vectors.sparkSession
    folder = workspace.new_folder(spark, "vectors")
    scaled(vectors).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    # Rows that repeat a query's id are searched for once.
    scaled(vectors.where(is_query)).groupBy("vec_id").agg(F.min("vector").alias("vector")).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    n_candidates, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups = max(1, -(-queries.count() // group_size))
    slices = max(1, -(-n_candidates // slice_size))
    turn = rotation(candidates, max(width or 0, 1))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    of_id = F.xxhash64("vec_id")
    group, part = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    asked = queries.select(F.pmod(of_id, F.lit(groups)).alias("group"), part.alias("slice"), "vec_id", "vector")
    offered = candidates.select(group.alias("group"), F.pmod(of_id, F.lit(slices)).alias("slice"), "vec_id", "vector")
    task = (F.col("group") * slices + F.col("slice")).cast("long").alias("task")
    met = asked.withColumn("is_query", F.lit(True)).unionByName(offered.withColumn("is_query", F.lit(False)))
    found = (
        met.select(task, "is_query", length.alias("length"), "vec_id", "vector")
        .repartition("task")
        .sortWithinPartitions("task", F.desc("is_query"), F.desc("length"), "vec_id")
        .mapInArrow(_search(turn, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
