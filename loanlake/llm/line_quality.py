"""Score the quality of texts with a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own features and those of its neighbours
(length, letters, capitals, digits, symbols, repeated words) speak for one of the
two, and neighbouring lines tend to agree.  Forward-backward gives each line's
probability of being good; a text's score is their mean, weighted by length.

Both directions run as prefix products of 2x2 matrices over all lines of a block
at once.  A null or empty text is one empty line and scored as such.  Training reads
a bounded number of labelled documents; every text is scored whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters handled at once, unless one text is longer.
BLOCK = 1 << 20
N_FEATURES = 9


@dataclass(frozen=True)
class LineModel:
    """Weights of the features of a line and its neighbours, and the pull of neighbouring lines to agree."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    agree: float


@cache
def _classes() -> np.ndarray:
    """Per code point: 1 letter, 2 capital, 4 digit, 8 blank."""
    chars = map(chr, range(sys.maxunicode + 1))
    kinds = (c.isalpha() | c.isupper() << 1 | c.isnumeric() << 2 | c.isspace() << 3 for c in chars)
    return np.fromiter(kinds, np.uint8, sys.maxunicode + 1)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and the number of lines of each text."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[codes]
    n_lines = np.array([t.count("\n") + 1 for t in texts])
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = ends - starts

    def per_line(marked: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marked, starts, dtype=np.int64)

    blank = (kind & 8) > 0
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    line_of = np.repeat(np.arange(len(ends)), length + 1)[begins]
    words = np.bincount(line_of, minlength=len(ends))
    repeated = distinct = np.zeros(len(ends))
    if len(begins):
        # A word's hash sums its characters, each mixed with its place in the word.
        word_start = np.zeros(len(codes), np.int64)
        word_start[begins] = begins
        place = np.arange(len(codes)) - np.maximum.accumulate(word_start)
        mixed = (codes.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(21))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        mixed[blank] = 0
        hashes = np.add.reduceat(mixed, begins)
        again = (hashes[1:] == hashes[:-1]) & (line_of[1:] == line_of[:-1])
        repeated = np.bincount(line_of[1:], weights=again, minlength=len(ends))
        order = np.lexsort((hashes, line_of))
        new = np.concatenate([[True], (np.diff(hashes[order]) != 0) | (np.diff(line_of[order]) != 0)])
        distinct = np.bincount(line_of[order], weights=new, minlength=len(ends))
    letters, capitals, digits = (per_line(kind & k > 0) for k in (1, 2, 4))
    symbols = per_line((kind & 13) == 0)
    size, many = np.maximum(length, 1), np.maximum(words, 1)
    columns = [
        np.log1p(length),
        letters / size,
        capitals / size,
        digits / size,
        symbols / size,
        np.minimum(letters / many, 30),
        repeated / many,
        distinct / many,
        words == 0,
    ]
    return np.stack(columns, axis=1).astype(np.float32), length, n_lines


def _with_neighbours(features: np.ndarray, first: np.ndarray, model_mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Scaled features of each line, of the line before and after it in its text, and a constant."""
    own = (features - model_mean) / spread
    last = np.roll(first, -1)
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def _passed(good: np.ndarray, first: np.ndarray, agree: float, longest: int) -> np.ndarray:
    """What the lines up to each one say of it, itself included: probabilities of bad and good."""
    own = np.stack([1 - good, good], axis=1)
    stay = 1 / (1 + np.exp(-agree))
    step = np.array([[stay, 1 - stay], [1 - stay, stay]])
    steps = step * own[:, None, :]
    steps[first] = own[first][:, None, :]  # a text's first line does not depend on the one before
    reach = 1
    while reach < longest:
        product = steps[:-reach] @ steps[reach:]
        steps[reach:] = product / product.sum(axis=(1, 2), keepdims=True)
        reach *= 2
    return steps[:, 0] / steps[:, 0].sum(axis=1, keepdims=True)


def _marginals(scores: np.ndarray, first: np.ndarray, agree: float, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of agreeing with the line before."""
    good = np.clip(1 / (1 + np.exp(-np.clip(scores, -30, 30))), 1e-9, 1 - 1e-9)
    own = np.stack([1 - good, good], axis=1)
    forward = _passed(good, first, agree, longest)
    backward = _passed(good[::-1], np.roll(first, -1)[::-1], agree, longest)[::-1]
    both = forward * backward / own
    stay = 1 / (1 + np.exp(-agree))
    left = np.roll(forward, 1, axis=0)
    same = stay * (left * backward).sum(axis=1)
    other = (1 - stay) * (left * backward[:, ::-1]).sum(axis=1)
    return both[:, 1] / both.sum(axis=1), same / (same + other)


def _firsts(n_lines: np.ndarray) -> np.ndarray:
    first = np.zeros(n_lines.sum(), bool)
    first[np.cumsum(n_lines) - n_lines] = True
    return first


def fit(features: np.ndarray, n_lines: np.ndarray, labels: np.ndarray, steps: int = 80) -> LineModel:
    """Climb the penalised likelihood of line labels, each line labelled as its text."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    first, longest = _firsts(n_lines), int(n_lines.max())
    x = _with_neighbours(features, first, mean, spread)
    y = np.repeat(labels, n_lines).astype(float)
    weight = np.repeat(1 / n_lines, n_lines)  # long texts count as much as short ones
    values = np.zeros(x.shape[1] + 1)
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, steps + 1):
        good, same = _marginals(x @ values[:-1], first, values[-1], longest)
        gradient = np.append(x.T @ ((y - good) * weight), ((1 - same) * weight)[~first].sum()) / len(n_lines)
        gradient -= 1e-3 * values
        gradient[-1] -= 0.05 * values[-1]
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values += 0.2 * slope / (1 - 0.9**i) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return LineModel(mean, spread, values[:-1], float(values[-1]))


def score(texts: list[str], model: LineModel) -> np.ndarray:
    """Length-weighted mean probability of a text's lines being good."""
    features, length, n_lines = line_features(texts)
    first = _firsts(n_lines)
    x = _with_neighbours(features, first, model.mean, model.spread)
    good, _ = _marginals(x @ model.weights, first, model.agree, int(n_lines.max()))
    starts = np.flatnonzero(first)
    return np.clip(np.add.reduceat(good * (length + 1), starts) / np.add.reduceat(length + 1, starts), 0, 1)


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in lists of about ``BLOCK`` characters, null as ''."""
    block: list[str] = []
    held = 0
    for text in texts:
        block.append(text.as_py() or "")
        held += len(block[-1])
        if held >= BLOCK:
            yield block
            block, held = [], 0
    if block:
        yield block


def learn_quality(docs: DataFrame, labels: DataFrame, n_documents: int = 3000) -> LineModel:
    """Learn from at most ``n_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is left out).
    """
    chosen = labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("double"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch["text"]):
                features, _, n_lines = line_features(block)
                borders = pa.array(np.cumsum([0, *n_lines]) * N_FEATURES, pa.int32())
                columns = [pa.ListArray.from_arrays(borders, pa.array(features.ravel())), batch["quality"].slice(at, len(block))]
                yield pa.RecordBatch.from_arrays(columns, ["features", "quality"])
                at += len(block)

    found = sample.mapInArrow(describe, "features array<float>, quality double").toArrow().combine_chunks()
    if not found.num_rows:
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(3 * N_FEATURES + 1), 0.0)
    lists = found["features"].combine_chunks()
    n_lines = np.asarray(lists.value_lengths()) // N_FEATURES
    return fit(lists.flatten().to_numpy().reshape(-1, N_FEATURES), n_lines, found["quality"].to_numpy())


def quality_of(text: Column, model: LineModel) -> Column:
    """The score of a text column, 0 to 1, higher for good texts."""

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([score(block, model) for block in blocks(texts)] or [np.empty(0)]))

    return judge(text)
