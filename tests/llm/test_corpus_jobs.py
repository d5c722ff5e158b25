"""The corpus queries and the preparation pipeline, end to end over small tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from loanlake.llm import jobs

#: Made-up syllables, so that each language has n-grams of its own.
SYLLABLES = {"aa": ["the", "ing", "wha"], "bb": ["sch", "ung", "ein"], "cc": ["que", "rad", "los"]}
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
N_DOCUMENTS = 240


def texts() -> list[tuple]:
    """Made-up documents: the last twenty repeat the first ones but for a word; two are blank."""
    rng, rows = np.random.default_rng(11), []
    for i in range(N_DOCUMENTS - 20):
        lang = list(SYLLABLES)[i % 3]
        lines = [" ".join("".join(rng.choice(SYLLABLES[lang], 4)) for _ in range(12)) for _ in range(4)]
        rows.append((i, "\n".join(lines), lang, "xyz"[i % 7 % 3]))
    for i in range(20):
        changed = rows[i][1].split(" ")
        changed[20] = "edited"
        rows.append((N_DOCUMENTS - 20 + i, " ".join(changed), *rows[i][2:]))
    rows += [(N_DOCUMENTS, None, None, None), (N_DOCUMENTS + 1, "", "aa", "x")]
    return [(*row, len(row[1] or "")) for row in rows]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, str]:
    """Folders with a small corpus and with an empty one."""
    folder, empty = (str(tmp_path_factory.mktemp(name)) for name in ("corpus", "empty"))
    docs = spark.createDataFrame(texts(), DOCUMENTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    for name, table in (("documents", docs), ("labels", labels)):
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return folder, empty


def test_pipeline_keeps_distinct_documents_and_encodes_them_intact(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    assert all(r["intact"] and r["n_tokens"] == len(r["ids"]) for r in rows)
    kept = {r["doc_id"] for r in rows}
    # One document of each pair of near copies stays; those without letters go.
    assert kept <= set(range(N_DOCUMENTS))
    assert not any(i in kept and i + N_DOCUMENTS - 20 in kept for i in range(20))
    assert len(rows) > len(kept) > N_DOCUMENTS / 2


def test_pipeline_of_an_empty_table_is_empty(spark, corpus):
    assert corpus_pipeline.run(spark, corpus[1]).count() == 0


def test_languages_are_judged_without_their_labels(spark, corpus):
    rows = {r["doc_id"]: r for r in jobs.document_languages(spark, corpus[0]).collect()}
    assert len(rows) == N_DOCUMENTS + 2
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in rows.items())
    assert all(rows[i]["lang_pred"] == lang for i, text, lang, *_ in texts() if text)
    assert rows[N_DOCUMENTS]["lang_pred"] == "und" == rows[N_DOCUMENTS + 1]["lang_pred"]


def test_quality_follows_its_threshold(spark, corpus):
    rows = jobs.document_quality(spark, corpus[0]).collect()
    assert len(rows) == N_DOCUMENTS + 2
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= jobs.GOOD_FROM) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)


@pytest.mark.parametrize(
    "query",
    [jobs.byte_tokens, jobs.word_tokens, jobs.recurring_lines, jobs.near_copies, jobs.exact_copies, jobs.byte_shards, jobs.source_mixture],
)
def test_every_document_has_one_row(spark, corpus, query):
    assert sorted(r["doc_id"] for r in query(spark, corpus[0]).collect()) == list(range(N_DOCUMENTS + 2))
    assert query(spark, corpus[1]).count() == 0
