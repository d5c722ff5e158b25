"""Identify the language of texts with bit-sliced n-gram Bloom filters.

One Bloom filter per language holds the trigrams that are usual in it.  The
filters are stored bit-sliced: each slot is a mask with one bit per language, so
looking up a trigram once returns every language that has it.  A text's hits are
counted per language and corrected for the filter's false positives; the
language that has the highest share of the text's trigrams wins.

A trigram is a lower-cased letter with the characters before and after it, where
anything but a letter counts as a blank.  So a text has one trigram per letter,
and a text without letters (a null or empty one too) has no language: ``und``,
score 0.  Ties go to the first language in code point order.  Texts are read
whole, a window at a time, so memory does not grow with their length.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_LANGUAGE = "und"
WINDOW = 1 << 20
N_SLOTS = 1 << 18
N_HASHES = 2
WORD_BITS = 64


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages: bit ``i`` of ``masks[w, slot]`` belongs to language ``64 w + i``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """The chance, per language, that a trigram it lacks is found."""
        return np.array([self.column(i).mean() ** N_HASHES for i in range(len(self.languages))])

    def column(self, language: int) -> np.ndarray:
        """One language's own filter."""
        return has_bit(self.masks[language // WORD_BITS], language)


def has_bit(masks: np.ndarray, language: int) -> np.ndarray:
    return (masks >> np.uint64(language % WORD_BITS)) & np.uint64(1)


@cache
def _is_letter() -> np.ndarray:
    points = range(sys.maxunicode + 1)
    return np.fromiter((chr(i).isalpha() for i in points), dtype=bool, count=len(points))


def trigrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the texts' trigrams, and the index of the text that each is from, a window at a time."""
    pieces: list[str] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        padded = f" {text.lower()} " if text else ""
        for start in range(0, len(padded) - 2, WINDOW):
            pieces.append(padded[start : start + WINDOW + 2])
            owners.append(i)
            held += len(pieces[-1])
            if held >= WINDOW:
                yield _hashed(pieces, owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _hashed(pieces, owners)


def _hashed(pieces: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    letter[ends - lengths] = False  # the first and last character of a piece only give context
    letter[ends - 1] = False
    at = np.flatnonzero(letter)
    grams = codes[at - 1] | codes[at] << np.uint64(21) | codes[at + 1] << np.uint64(42)
    grams *= np.uint64(0x9E3779B97F4A7C15)  # spreads the bits, as the golden ratio does
    return grams ^ grams >> np.uint64(29), np.repeat(np.array(owners), lengths)[at]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(20 * i) & np.uint64(N_SLOTS - 1)).astype(np.int64) for i in range(N_HASHES)]


def learn_filters(labelled: DataFrame, documents_per_language: int = 3000, least_share: float = 3e-5) -> LanguageFilters:
    """Learn each language's usual trigrams from labelled texts.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a language are
    left out.  About ``documents_per_language`` documents of each language are
    read, chosen by a hash of their id.  A trigram is usual if it makes up
    ``least_share`` of its language's trigrams, which bounds what reaches the
    driver to ``1 / least_share`` hashes per language.
    """
    known = labelled.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters((), np.zeros((1, N_SLOTS), dtype=np.uint64))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, documents_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < shares[F.col("lang")]).select("lang", "text")
    counts = sample.mapInArrow(_count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * least_share).select("lang", "gram")
    found = usual.toArrow()
    languages = tuple(sorted(sizes))
    masks = np.zeros((-(-len(languages) // WORD_BITS), N_SLOTS), dtype=np.uint64)
    grams = found["gram"].to_numpy().view(np.uint64)
    of = np.array(found["lang"].to_pylist(), dtype=object)
    for i, language in enumerate(languages):
        for slots in _slots(grams[of == language]):
            masks[i // WORD_BITS, slots] |= np.uint64(1 << i % WORD_BITS)
    return LanguageFilters(languages, masks)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            texts[language].append(text)
        for language, own in texts.items():
            for grams, _ in trigrams(own):
                distinct, n = np.unique(grams, return_counts=True)
                columns = [pa.array([language] * len(n), pa.string()), pa.array(distinct.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def classify(texts: list[str | None], filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """The language of each text and the share of its trigrams that are usual in it."""
    n_languages = len(filters.languages)
    hits = np.zeros((n_languages, len(texts)))
    n_grams = np.zeros(len(texts))
    for grams, owners in trigrams(texts):
        n_grams += np.bincount(owners, minlength=len(texts))
        slots = _slots(grams)
        for word, masks in enumerate(filters.masks):
            having = masks[slots[0]]
            for more in slots[1:]:
                having &= masks[more]
            for i in range(word * WORD_BITS, min((word + 1) * WORD_BITS, n_languages)):
                hits[i] += np.bincount(owners, weights=has_bit(having, i), minlength=len(texts))
    if not n_languages:
        return [NO_LANGUAGE] * len(texts), n_grams * 0
    chance = filters.false_positives()[:, None]
    shares = np.clip((hits / np.maximum(n_grams, 1) - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
    best = shares.argmax(axis=0)
    names = [filters.languages[b] if n else NO_LANGUAGE for b, n in zip(best, n_grams, strict=True)]
    return names, np.where(n_grams > 0, shares.max(axis=0), 0.0)


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a text column."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = classify(texts.to_pylist(), filters)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], fields=list(kind))

    return identify(text.cast("string"))


def known_languages(docs: DataFrame, filters: LanguageFilters, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` written in a language the filters know, unchanged.

    Texts without letters go, and texts of which less than ``least_score`` looks
    like any language.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = docs.select(row, language_of(F.col("text"), filters).alias("language"))
    return judged.where(
        (F.col("language.lang_pred") != NO_LANGUAGE) & (F.col("language.score") >= least_score)
    ).select("row.*")
