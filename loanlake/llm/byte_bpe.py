"""Encode texts with byte-level BPE, and decode the ids to bytes.

Texts of up to ``CHUNK`` characters are encoded where they lie.  Longer ones are
cut into overlapping chunks that are spread over the cluster, pre-tokenised and
encoded side by side, then stitched: ids of the next chunk count from the first
pre-token boundary that it shares with the text so far.  Where a chunk began
inside a pre-token, the few pre-tokens up to such a boundary are encoded anew.
The ids are exactly those of encoding the whole text at once.

A null text counts as empty and has no ids.  Special tokens do not exist: their
strings are ordinary text.  Equal long texts are encoded once, and so are equal texts
in consecutive rows, as a mix that repeats documents holds them.  An empty table gives an
empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.sources import workspace

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks whose ids a task holds at once.
CHUNKS_AT_ONCE = 16
CHUNK = 1 << 15
OVERLAP = 1 << 8
#: A match that ends this close to a chunk's end may go on in the next one.
LOOKAHEAD = 3

_split = regex.compile(SPLIT_PATTERN)


def read_vocabulary(path: str) -> bytes:
    """The contents of a rank file (base64 token and rank per line), to hand to the functions below."""
    return Path(path).read_bytes()


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder of a vocabulary, built once per Python process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _id_lists(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    flat = np.concatenate(lists).astype(np.int32) if lists else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def encoded(text: Column, vocabulary: bytes) -> Column:
    """The ids of a text column, each text in one piece."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, lists = encoding(vocabulary), []
        for text, repeats in groupby(t.as_py() or "" for t in texts):
            ids = coder.encode_to_numpy(text, disallowed_special=())
            lists += [ids for _ in repeats]
        return _id_lists(lists)

    return encode(text)


def decoded(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that a column of ids stands for; null for null ids."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        coder = encoding(vocabulary)
        # One list at a time: as Python integers, ids take several times their size.
        texts = (coder.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists)
        return pa.array(texts, pa.binary())

    return decode(ids)


def cut_into_chunks(text: str) -> list[str]:
    """Chunks that start every ``CHUNK`` characters and overlap by ``OVERLAP``."""
    return [text[at : at + CHUNK + OVERLAP] for at in range(0, max(len(text) - OVERLAP, 1), CHUNK)]


def encode_chunk(chunk: str, coder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends of a chunk's pre-tokens in characters, the number of ids up to each, and the ids."""
    ends, counts, ids = [0], [0], []
    for match in _split.finditer(chunk):
        ids += coder.encode_ordinary(match[0])
        ends.append(match.end())
        counts.append(len(ids))
    return np.array(ends, np.int32), np.array(counts, np.int32), np.array(ids, np.int32)


def stitch(chunks: list[dict], coder: tiktoken.Encoding) -> np.ndarray:
    """The ids of a whole text from its chunks in order (``chunk``, ``ends``, ``counts``, ``ids``)."""
    out: list[np.ndarray] = []
    at = 0  # a pre-token boundary of the whole text; everything before it is encoded
    text, begin = "", 0  # what is at hand from ``begin`` on
    for i, part in enumerate(chunks):
        start, last = i * CHUNK, i == len(chunks) - 1
        text = text[at - begin :] + part["chunk"][begin + len(text) - start :] if text else part["chunk"]
        begin = at
        ends, counts = np.asarray(part["ends"]) + start, part["counts"]
        safe = begin + len(text) - (0 if last else LOOKAHEAD)
        while at < begin + len(text):
            here = np.searchsorted(ends, at)
            if here < len(ends) and ends[here] == at:
                # Back in step with this chunk: take all it has up to its last sure boundary.
                upto = np.searchsorted(ends, safe, side="right") - 1
                out.append(np.asarray(part["ids"][counts[here] : counts[upto]]))
                at = int(ends[upto])
                break
            match = _split.match(text, at - begin)
            if begin + match.end() > safe:
                break
            out.append(np.array(coder.encode_ordinary(match[0])))
            at = begin + match.end()
    return np.concatenate(out) if out else np.empty(0, np.int32)


def _encode_long(long_texts: DataFrame, vocabulary: bytes) -> DataFrame:
    """``digest`` and ``ids`` of each distinct text."""

    def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = cut_into_chunks(text)
                columns = [pa.array([digest] * len(own)), pa.array(range(len(own)), pa.int32()), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "number", "chunk"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), CHUNKS_AT_ONCE):
                part = batch.slice(at, CHUNKS_AT_ONCE)
                columns = zip(*[encode_chunk(c, coder) for c in part["chunk"].to_pylist()], strict=True)
                coded = pa.StructArray.from_arrays([_id_lists(list(c)) for c in columns], ["ends", "counts", "ids"])
                yield pa.RecordBatch.from_arrays([*part.columns, coded], [*part.schema.names, "encoded"])

    @F.arrow_udf("array<int>")
    def stitch_texts(parts: pa.Array) -> pa.Array:
        coder = encoding(vocabulary)
        return _id_lists([stitch([x | x.pop("encoded") for x in p.as_py()], coder) for p in parts])

    chunks = (
        long_texts.dropDuplicates(["digest"])
        .mapInArrow(chunks_of, "digest string, number int, chunk string")
        .repartition("digest", "number")
    )
    coded = "encoded struct<ends: array<int>, counts: array<int>, ids: array<int>>"
    parts = chunks.mapInArrow(encode_chunks, f"digest string, number int, chunk string, {coded}")
    in_order = F.array_sort(F.collect_list(F.struct("number", "chunk", "encoded")))
    return parts.groupBy("digest").agg(in_order.alias("parts")).select("digest", stitch_texts("parts").alias("ids"))


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the ``ids`` of its ``text``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    is_long = F.char_length(F.coalesce("text", F.lit(""))) > CHUNK + OVERLAP
    short = rows.where(~is_long).select("row", encoded(F.col("text"), vocabulary).alias("ids"))
    long = rows.where(is_long).withColumn("digest", F.sha2("text", 256))
    folder = workspace.new_folder(docs.sparkSession, "long-texts")
    _encode_long(long.select("digest", "text"), vocabulary).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    return short.unionByName(long.join(found, "digest").select("row", "ids"))
