"""Importance draw, URL filter and source divergence against plain versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm import importance_draw, jobs, source_divergence, transducer, url_filter, words
from loanlake.llm.numbering import numbered

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
VOCABULARY = ["a", "ab", "abc", "B2", "été", "ÉTÉ", "x9y", "zz", "z", "Ab", "日本"]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with nulls, wordless and long texts, a repeated row and columns with clashing names."""
    rng = np.random.default_rng(5)
    texts = [None, "", " .-\n", "word " * 3_000] + [" ".join(rng.choice(VOCABULARY, n)) for n in rng.integers(1, 60, 90)]
    rows = [(i, t, (None, "en", "fr")[i % 3], (None, "a", "b", "c")[i % 4], "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, source string, key string, rank int")


def test_words_do_not_depend_on_blocks(monkeypatch):
    text = "One, two2 three_four ÄÖ\x00five " * 50
    whole = [w.translate(LOWER).encode() for w in WORD.findall(text.translate(LOWER))]
    monkeypatch.setattr(words, "BLOCK", 7)
    assert [w for block in words.word_blocks(text.encode(), words.LETTERS_AND_DIGITS) for w in block] == whole
    pairs = [b for _, buckets in importance_draw.feature_buckets(text.encode(), 1000, 2) for b in buckets]
    features = whole + [b" ".join(p) for p in zip(whole, whole[1:])]
    assert Counter(pairs) == Counter(zlib.crc32(f) % 1000 for f in features)


def drawn_by_hand(rows, target, percent, least_words, n_buckets):
    def buckets(text):
        return [zlib.crc32(w.encode()) % n_buckets for w in WORD.findall((text or "").translate(LOWER))]

    own, wanted = Counter(b for r in rows for b in buckets(r["text"])), Counter(b for t in target for b in buckets(t))
    n_own, n_wanted = sum(own.values()), sum(wanted.values())
    found = []
    for row in rows:
        features = buckets(row["text"])
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (n_own + n_buckets) / ((own[b] + 1) * (n_wanted + n_buckets)))) for b in features
        ]
        weight = sum(gains) // len(gains) if gains else 0
        draw = (int(hashlib.sha256(f"2024:{row['doc_id']}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        found.append((row["doc_id"], len(features), weight, weight + math.floor(-1000 * math.log(-math.log(draw)))))
    best = sorted((f for f in found if f[1] >= least_words), key=lambda f: (-f[3], f[0]))
    best = best[: len(best) * percent // 100]
    return Counter([(*f, i + 1) for i, f in enumerate(best)] + [(*f, None) for f in (Counter(found) - Counter(best)).elements()])


@pytest.mark.parametrize("percent", [0, 1, 30, 100])
def test_draw_equals_a_sort_of_all_scores(spark, docs, percent):
    target = spark.createDataFrame([("ab abc zz",), (None,)], "text string")
    got = importance_draw.importance_draw(docs, target, percent=percent, least_words=5, n_buckets=50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == drawn_by_hand(docs.collect(), ["ab abc zz", None], percent, 5, 50)


def test_draw_without_rows_ids_or_targets(spark, docs):
    target = docs.select("text").limit(0)
    assert importance_draw.importance_draw(docs.limit(0), target).count() == 0
    without_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    ranks = importance_draw.importance_draw(without_ids, target, percent=50, least_words=0).select("rank").collect()
    assert sorted(r["rank"] for r in ranks if r["rank"]) == list(range(1, len(ranks) // 2 + 1))


def test_rows_are_numbered_in_order_over_many_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(16)
    assert {(r["v"], r["place"]) for r in numbered(rows, "place", "v").collect()} == {(i, i) for i in range(1000)}


def test_transducer_is_minimal_and_keeps_the_order():
    terms = sorted(a + b + c for a in (b"", b"x", b"yy") for b in (b"a", b"\xff") for c in (b"ing", b"ed", b""))
    made = transducer.build(terms)
    assert [made.ordinal(t) for t in terms] == list(range(len(terms)))
    assert made.ordinal(b"") == made.ordinal(b"xai") == made.ordinal(b"xaing ") == -1
    # Every state has endings of its own: its terms from there on differ from those of any other state.
    endings = [{t[len(p) :] for t in terms if t.startswith(p)} for p in {t[:i] for t in terms for i in range(len(t) + 1)}]
    assert len(made.ends) == len({frozenset(e) for e in endings})
    assert transducer.build([]).ordinal(b"a") == -1


def diverged_by_hand(rows, least_documents, top_terms):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        lang, source = row["lang"] or "", row["source"] or ""
        terms = [t.translate(LOWER) for t in TERM.findall(row["text"] or "")]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, found in documents.items():
        kept = sorted((t for t, n in found.items() if n >= least_documents), key=str.encode)
        sources = [s for owner, s in counts if owner == lang]

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return [1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept]

        share = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(share[s], share[o])), o) for o in sources if o != s]
            terms = [(-((p - q) ** 2 // (p + q)), t) for p, q, t in zip(share[s], usual, kept) if counts[lang, s][t] and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda v: (v[0], v[1].encode()))[:top_terms])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("pass_bytes", [1, 1 << 20])
def test_divergence_equals_a_dense_count(docs, pass_bytes):
    """Also when every block of three terms takes a pass of its own."""
    got = source_divergence.source_divergence(docs, 5, top_terms=3, terms_per_block=3, pass_bytes=pass_bytes)
    assert {tuple(r) for r in got.collect()} == diverged_by_hand(docs.collect(), 5, 3)


def test_divergence_without_kept_terms_or_rows(docs):
    assert {r["value"] for r in source_divergence.source_divergence(docs, 10_000).collect()} == {0}
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def url_model(spark):
    return url_filter.learn_filter(url_filter.labelled_urls(spark))


def test_rules_decide_before_the_filter(spark, url_model):
    urls = {
        "https://WWW.Example.org/es/1?x=/en/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/x://b.org/": ("a.com", "/fr/x://b.org/", "com/fr/", "allow"),
        "http://a.com?/de/": ("a.com", "", None, None),
        "http://a.org": ("a.org", "", None, None),
        "a.org/x": ("", "", None, None),
        "": ("", "", None, None),
        "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "h", 1.0, None) for u in [*urls, None]], "url string, host string, features double, rule string")
    rows = url_filter.judged(pages, jobs.URL_RULES, url_model).collect()
    assert len(rows) == len(urls) + 1
    for row in rows:
        host, path, rule, verdict = urls[row["row"]["url"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == (verdict or ("block" if row["score"] > 0.5 else "allow"))
    assert url_filter.judged(pages.limit(0), jobs.URL_RULES, url_model).count() == 0


def test_filter_generalises_to_urls_it_was_not_fitted_to(spark):
    """Each fifth of the labelled URLs is judged by a filter fitted to the rest."""
    labelled = url_filter.labelled_urls(spark).withColumn("fold", F.crc32("url") % 5)
    right = 0
    for fold in range(5):
        model = url_filter.learn_filter(labelled.where(F.col("fold") != fold))
        right += url_filter.judged(labelled.where(F.col("fold") == fold), [], model).where("verdict = row.verdict").count()
    assert right >= 0.75 * labelled.count()
