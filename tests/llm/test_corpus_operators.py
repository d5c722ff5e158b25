"""Corpus operators on small made-up texts, with nulls, blanks, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlake.llm import (
    byte_bpe,
    exact_copies,
    language_id,
    line_quality,
    line_templates,
    near_copies,
    shards,
    source_mix,
    token_counts,
    top_inner_products,
)

LONG = "word " * 20_000 + "x" * 40_000 + " \n\n  Ende's 12,5 né" * 900
ODD_TEXTS = [None, "", " \t\n", "it's  a test\n\n of 123 things", "Ça va? <|endoftext|> don't", "\x00 \x1c", LONG, LONG]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with a null id, repeated rows and columns that operators use as names themselves."""
    rows = [(i if i else None, t, "s" if i % 3 else None, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, size int")


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


def test_bytes_are_encoded_as_the_library_does_and_decoded_back(odd):
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = byte_bpe.encoding(vocabulary)
    coded = byte_bpe.encode_documents(odd, vocabulary)
    rows = coded.select("row.text", "ids", byte_bpe.decoded(F.col("ids"), vocabulary).alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row["ids"] == coder.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_repeated_rows_get_the_ids_of_their_own_text(spark):
    texts = ["a b", "a b", None, "", "c", "a b"]
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    rows = byte_bpe.encode_documents(docs, vocabulary).collect()
    assert [r["ids"] for r in rows] == [byte_bpe.encoding(vocabulary).encode_ordinary(t or "") for t in texts]


@pytest.mark.parametrize("text", ["a" * 90_000, " \n" * 40_000 + "b", "ab, 12" * 12_000, "!é " * 30_000 + "\n" * 35_000])
def test_stitched_chunks_equal_the_whole(text):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" a": 257, b"\n\n": 258, b"aa": 259}
    coder = tiktoken.Encoding("tiny", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = [
        dict(zip(("chunk", "ends", "counts", "ids"), (c, *byte_bpe.encode_chunk(c, coder)), strict=True))
        for c in byte_bpe.cut_into_chunks(text)
    ]
    assert byte_bpe.stitch(parts, coder).tolist() == coder.encode_ordinary(text)


def test_prefix_counts_match_the_library(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    table = token_counts.prefix_counts(F.col("text"), token_counts.read_vocabulary(path)).alias("t")
    counted = odd.select("text", table)
    cut = token_counts.characters_within(F.col("t"), 5).alias("cut")
    n = token_counts.total_tokens(F.col("t")).alias("n")
    until = token_counts.tokens_until(F.col("t"), F.lit(20)).alias("until")
    rows = counted.select("text", cut, n, until).collect()
    for row in rows:
        text = row["text"] or ""
        assert row["n"] == len(library.encode(text, add_special_tokens=False).ids)
        assert len(library.encode(text[: row["cut"]], add_special_tokens=False).ids) <= 5
        assert row["until"] <= row["n"]


def test_equal_texts_keep_the_longest(spark, odd):
    more = spark.createDataFrame([(20, "a b"), (21, "ab"), (22, "a\tb"), (23, "b a")], "doc_id long, text string")
    docs = odd.select("doc_id", "text").union(more)
    got = {r["doc_id"]: r for r in exact_copies.exact_copies(docs, bucket_bytes=10).collect()}
    assert [got[i]["keep_id"] for i in (20, 21, 22, 23)] == [20, 20, 20, 23]
    assert got[20]["group_size"] == 3 and got[20]["kept"] and not got[21]["kept"]
    assert got[21]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    assert got[None]["keep_id"] == 2 and got[7]["keep_id"] == 6
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_bytes", [20, 1 << 20])
def test_exact_copies_equal_a_comparison_of_all_texts(spark, bucket_bytes):
    rng = np.random.default_rng(8)
    texts = [None, "", " ", "a b", "ab", "a\tb ", "ba", *[words(rng, int(n)) for n in rng.integers(1, 12, 30)]]
    # Some ids are missing or repeated, some with the same text.
    rows = [(None if i % 11 == 0 else i % 150, texts[int(rng.integers(len(texts)))]) for i in range(300)]
    rows += rows[:40]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string"), bucket_bytes).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(m[2], members[0][2], len(members), i == 0, digest) for i, m in enumerate(members)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_the_directory_doubles_until_every_bucket_fits(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"), F.when(F.col("id") == 5, 9000).otherwise(10).alias("n_bytes"))
    depth, slots = exact_copies.directory(keys, 100)
    held = keys.withColumn("slot", exact_copies.slot(depth)).join(slots, "slot").groupBy("bucket", "depth").agg(F.sum("n_bytes").alias("n"), F.max("n_bytes").alias("longest"))
    found = held.toPandas()
    assert found["n"].sum() == 38990 and (found["n"] - found["longest"] <= 100).all()
    assert found["depth"].nunique() > 1 and found["depth"].max() == depth


def test_shards_are_even_though_one_text_fills_half(spark):
    rows = [(i, "same text" if i % 2 else f"text {i}" if i % 7 else None) for i in range(4000)]
    got = shards.byte_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() <= 0.02 * sums.mean()
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    texts = {i: t or "" for i, t in rows}
    assert all(zlib.crc32(texts[r.doc_id].encode()) == r.text_crc32 for r in got.itertuples())
    assert shards.byte_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_texts_without_ids_of_their_own_are_spread(spark):
    rows = [(7 if i % 2 else None, "same text") for i in range(4000)]
    got = shards.byte_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(got) == 4000 and len(sums) == 8 and sums.max() - sums.min() <= 0.05 * sums.mean()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in got.groupby("shard"))


def test_mix_meets_its_targets(spark, odd):
    rng = np.random.default_rng(1)
    rows = [(i, words(rng, int(rng.integers(1, 60))), [None, "a", "b", "c", "d"][min(i % 9, 4)], 9) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    plan = source_mix.planned_mix(docs).select("row.source", "size", "source_size", "target", "taken").toPandas()
    by = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["taken"] == by["target"].round()).all() and (plan["taken"] <= 2 * plan["size"]).all()
    # Filling by hand: share what is left by weight until no source exceeds its cap.
    weights, capped = dict(zip(by.index, [5, 2, 1, 5, 2], strict=True)), {}
    while True:
        left = 1.5 * by["size"].sum() - sum(capped.values())
        total = sum(w for s, w in weights.items() if s not in capped)
        over = {s: 2 * by["size"][s] for s, w in weights.items() if s not in capped and left * w / total > 2 * by["size"][s]}
        if not over:
            break
        capped |= over
    want = [capped.get(s, left * w / total) for s, w in weights.items()]
    assert np.allclose(by["target"], want)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(source_mix.word_count(F.col("text")))).first()[0] == plan["taken"].sum()
    assert source_mix.planned_mix(odd).count() == len(ODD_TEXTS)
    assert source_mix.planned_mix(odd.limit(0)).count() == 0


def test_mix_of_whole_documents_cuts_no_text(spark):
    rng = np.random.default_rng(9)
    rows = [(None if i % 2 else i, words(rng, int(rng.integers(5, 40))), "abc"[i % 3]) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mixed_documents(docs, whole_documents=True).toPandas()
    assert set(mixed["text"]) <= {text for _, text, _ in rows}
    targets = {r["source"]: r["target"] for r in source_mix.planned_mix(docs).select("row.source", "target").distinct().collect()}
    taken = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    assert all(abs(taken[source] - target) <= 20.5 for source, target in targets.items())


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [np.round(rng.normal(size=7) * (1 + i % 5), 2).tolist() for i in range(900)]
    vectors[7:300] = [vectors[7]] * 293  # many ties
    rows = list(enumerate(vectors)) + [(1000, None), (1050, [float("nan")] * 7), (1100, [1.0, None]), (1150, [0.5, -0.25])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_inner_products.exact_top_k(table, F.col("vec_id") % 50 == 0, group_size=8, slice_size=200).collect()
    full = {i: np.floor(256 * np.array((v + [0.0] * 7)[:7])).astype(int) for i, v in rows if i < 1000 or i == 1150}
    want = []
    for q in (i for i in full if i % 50 == 0):
        best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_vectors_without_an_id_take_no_part(spark):
    table = spark.createDataFrame([(None, [9.0]), (0, [1.0]), (1, [2.0]), (1, [3.0])], "vec_id long, embedding array<double>")
    got = top_inner_products.exact_top_k(table, F.col("vec_id").isNull() | (F.col("vec_id") == 0))
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 3 * 256 * 256), (0, 2, 1, 2 * 256 * 256)]
    assert top_inner_products.exact_top_k(table.limit(0), F.lit(True)).count() == 0


def test_near_copies_are_grouped_and_others_left(spark):
    rng = np.random.default_rng(3)
    base = words(rng, 300).split()
    close = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 10)]
    far = " ".join(base[:150]) + " " + words(rng, 150)
    texts = [None, "", "two words", "Two  words", " ".join(base), *close, far, *(words(rng, 80) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_copies.near_copies(docs).collect()}
    assert [groups[i] for i in range(5)] == [0, 0, 2, 2, 4]
    assert {groups[i] for i in range(5, 5 + len(close))} == {4}
    alone = range(5 + len(close), len(texts))
    assert all(groups[i] == i for i in alone)
    assert near_copies.without_near_copies(docs).count() == 3 + len(alone)
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = np.random.default_rng(8)
    a, b, c, d, e = (words(rng, 60) for _ in range(5))
    rows = [(1, a), (None, a), (None, b), (None, b), (None, c), (5, d), (5, e), (5, e), (6, e + " more"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    stay = near_copies.without_near_copies(docs)
    assert stay.columns == docs.columns
    got = [(r["doc_id"], r["text"] or "") for r in stay.collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (None, c), (5, d), (5, e), (None, "")], key=str)
    groups = near_copies.near_copies(docs).collect()
    assert len(groups) == len(rows) and sum(r["kept"] for r in groups) == 6
    assert {(r["group_id"], r["group_size"]) for r in groups if r["doc_id"] == 6} == {(5, 3)}


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(6)
    for size in (0, 3, 200, 5000):
        common, a, b = (rng.integers(0, 1 << 63, size * n, np.uint64) for n in (4, 1, 2))
        bits = near_copies.parity(np.concatenate([common, a])) ^ near_copies.parity(np.concatenate([b, common]))
        differing = sum(int(word).bit_count() for word in bits.view(np.uint64))
        assert differing <= len(a) + len(b)
        assert size != 200 or differing > 300  # about 353 of 600 are expected to show in 1024 bits


def aligned_words(text, others):
    """Longest common subsequence of a text with each of some texts of one length, by the full table."""
    row = np.zeros((len(others), others.shape[1] + 1), int)
    for word in text:
        grown = np.where(others == word, row[:, :-1] + 1, row[:, 1:])
        row[:, 1:] = np.maximum.accumulate(np.maximum(grown, row[:, 1:]), axis=1)
    return row[:, -1]


@pytest.mark.parametrize("n_words", [3, 60, 400])
def test_banded_alignment_equals_the_full_table(n_words):
    rng = np.random.default_rng(n_words)
    for edits in (0, 1, n_words // 20, n_words // 10):
        a = rng.integers(0, 40, n_words)
        b = a.copy()
        b[rng.integers(0, n_words, edits)] = 99
        moved = np.concatenate([np.delete(b, rng.integers(0, n_words, edits)), rng.integers(0, 40, n_words)])[:n_words]
        for other in (b, moved):
            common = aligned_words(a, other[None])[0]
            wanted = common / (2 * n_words - common)
            got = near_copies.similarity(*(near_copies.marks(" ".join(map(str, t))) for t in (a, other)), 0.8)
            assert got == pytest.approx(wanted) if wanted >= 0.8 else got < 0.8


def test_one_changed_word_in_a_short_text_is_a_near_copy(spark):
    text = words(np.random.default_rng(1), 46).split()
    rows = [" ".join(text), " ".join([*text[:20], "changed", *text[21:]]), " ".join([*text[:9], "other", *text[10:30], "edit", *text[31:]])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r["group_id"] for r in near_copies.near_copies(docs).collect()} == {0}


def test_near_copies_equal_a_brute_force_search(spark):
    """A large group that drifts away from its origin, so that many of its members are only linked by others."""
    rng = np.random.default_rng(7)
    text, texts = words(rng, 120).split(), []
    for i in range(150):
        if i % 3 == 0:
            text = list(text)
            text[int(rng.integers(120))] = f"new{i}"
        copy = list(text)
        copy[int(rng.integers(120))] = f"own{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root, tokens = list(range(len(texts))), np.array([text.split() for text in texts])
    for i in range(len(texts)):
        common = aligned_words(tokens[i], tokens)
        for j in np.flatnonzero(common / (2 * tokens.shape[1] - common) >= 0.8):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    assert {r["doc_id"]: r["group_id"] for r in near_copies.near_copies(docs).collect()} == dict(enumerate(root))


def test_links_within_a_large_group_are_followed_once(spark, monkeypatch):
    """Groups that later comparisons join are merged as groups, not member by member."""
    rng = np.random.default_rng(7)
    text, texts = words(rng, 120).split(), []
    for i in range(150):
        if i % 3 == 0:
            text = list(text)
            text[int(rng.integers(120))] = f"new{i}"
        texts.append(" ".join([*text[:60], f"own{i}", *text[61:]]))
    followed, components = [], near_copies.components

    def counted(edges, tables):
        followed.append(edges.distinct().count())
        return components(edges, tables)

    monkeypatch.setattr(near_copies, "components", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["group_id"] for r in near_copies.near_copies(docs).collect()} == {0}
    assert len(followed) > 1 and sum(followed) < 4 * len(texts)


def test_recurring_lines_go_from_all_but_the_first(spark, odd):
    notice = "Posted on {} by the staff of our small town library desk"
    rows = [(i, f"own line number {'abcdef'[i]} {'ghijkl'[i]}\n{notice.format(2000 + i)}\nYes", i) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    got = {r["doc_id"]: r for r in line_templates.deduplicated_lines(docs).collect()}
    assert got[0]["text"] == rows[0][1]
    assert all(got[i]["text"] == rows[i][1].split("\n")[0] for i in range(1, 6))
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert line_templates.deduplicated_lines(odd).count() == len(ODD_TEXTS)


def test_lines_that_recur_word_for_word_go_however_short(spark):
    lines = ["Menu", "這一行沒有空格", "Back to top", "eleven words that only two of all these documents have here"]
    rows = [(i, "\n\n".join([f"own {'abc'[i]}", *lines[: 4 - i]])) for i in range(3)]
    got = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in got.select("row.doc_id", "text", "n_dropped").collect()}
    assert texts == {0: (rows[0][1], 0), 1: ("own b\n\n\n", 3), 2: ("own c\n\n", 2)}


def test_different_rows_of_numbers_stay(spark):
    rows = [(i, "\n".join([" ".join(str(i * 100 + c) for c in range(n)) for n in (3, 12, 30)] + ["7 8 9", f"Total {i} {i + 1}"])) for i in range(30)]
    got = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in got.select("row.doc_id", "text").collect()}
    assert texts == {i: text if i == 0 else text.replace("\n7 8 9", "") for i, text in rows}


def test_languages_of_held_out_texts(spark, odd):
    rng = np.random.default_rng(4)
    syllables = {"aa": ["the", "ing", "wh"], "bb": ["sch", "ung", "ein"], "cc": ["ció", "que", "ra"]}
    rows = [(i, " ".join("".join(rng.choice(s, 3)) for _ in range(20)), lang) for i, (lang, s) in enumerate(list(syllables.items()) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn_filters(docs.where("doc_id < 60"))
    judged = docs.where("doc_id >= 60").select("lang", language_id.language_of(F.col("text"), filters).alias("l"))
    assert judged.where("lang = l.lang_pred").count() == 60
    blank = odd.where("doc_id <= 2 or doc_id is null").select(language_id.language_of(F.col("text"), filters).alias("l"))
    assert {tuple(r["l"]) for r in blank.collect()} == {("und", 0.0)}
    assert language_id.learn_filters(docs.limit(0)).languages == ()


def test_quality_separates_held_out_texts(spark):
    rng = np.random.default_rng(5)

    def text(good):
        return "\n".join(words(rng, 12) if good else re.sub(" ", "$$ ", words(rng, 12).upper()) for _ in range(4))

    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(200)] + [(200, None), (201, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).where("doc_id < 100")
    model = line_quality.learn_quality(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", line_quality.quality_of(F.col("text"), model).alias("s")).collect()}
    assert min(scores[i] for i in range(101, 200, 2)) > 0.7 > 0.3 > max(scores[i] for i in range(100, 200, 2))
    assert scores[200] == scores[201]
