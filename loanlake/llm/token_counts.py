"""Count tokens once, up to the end of every word of a text.

Tokens of the word-level vocabulary never cross blanks, so the count of a prefix
that ends with a word follows from the one before it: add the cost of the next
word.  The table of all those counts answers what a text costs, where it must be
cut to fit a budget and what a cut text costs, without encoding it again.  Costs
of words are remembered per Python process, so only new words are encoded.

Counts are those of the ``tokenizers`` library for the whole text: no tokens are
added, and the strings of special tokens inside a text count as those tokens.
Words end at a space, tab, newline, vertical tab, form feed or carriage return.
A text is only ever cut after a word, so one whose first word exceeds a budget is cut to
nothing.  Null, empty and blank texts have an empty table and 0 tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Word costs kept per Python process; beyond it the memory starts afresh.
REMEMBERED_WORDS = 500_000
#: Characters tabulated at once, unless one text is longer.
BLOCK = 1 << 20
BLANKS = "\t\n\x0b\x0c\r"
END = "\0"


def read_vocabulary(path: str) -> str:
    """The contents of a tokenizer's JSON file, to hand to the functions below."""
    return Path(path).read_text(encoding="utf-8")


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordCosts:
    """Tokens per word, encoding each word only the first time.

    The vocabulary's merges are run by ``tiktoken``, which is several times as
    fast, with a NUL for the mark of a word's end.  Words that hold a NUL or may
    hold a special token go through the tokenizer itself.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        settings = json.loads(vocabulary)
        suffix = settings["model"]["end_of_word_suffix"]
        byte_of = _byte_of()

        def raw(token: str) -> bytes:
            ends = END.encode() if token.endswith(suffix) else b""
            return bytes(byte_of[c] for c in token.removesuffix(suffix)) + ends

        letters = [bytes([b]) for b in range(256)]
        merged = (raw(m if isinstance(m, str) else "".join(m)) for m in settings["model"]["merges"])
        ordered = dict.fromkeys(chain(letters, (x + END.encode() for x in letters), merged))
        self.merges = tiktoken.Encoding(
            "words", pat_str=r"[^\x00]*\x00", mergeable_ranks={t: i for i, t in enumerate(ordered)}, special_tokens={}
        )
        self.piece = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = [t["content"] for t in settings["added_tokens"]]
        self.costs: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Make the costs of these words known."""
        if len(self.costs) > REMEMBERED_WORDS:
            self.costs = {}
        new = [w for w in words if w not in self.costs]
        text = " ".join(new)
        if END in text or any(s in text for s in self.specials):
            odd = [w for w in new if END in w or any(s in w for s in self.specials)]
            self.costs.update((w, len(self.tokenizer.encode(w, add_special_tokens=False).ids)) for w in odd)
            new = [w for w in new if w not in self.costs]
            text = " ".join(new)
        if new:
            # A capital sigma has one lower case here, wherever it stands.
            plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            marked = regex.sub(r"[^\S ]+", "", self.piece.sub(r"\g<0>" + END, plain))
            self.costs.update(zip(new, map(len, map(self.merges.encode_ordinary, marked.split(" "))), strict=True))


@lru_cache(maxsize=2)
def word_costs(vocabulary: str) -> WordCosts:
    return WordCosts(vocabulary)


def words_of(text: str) -> list[str]:
    for blank in BLANKS:
        text = text.replace(blank, " ")
    return list(filter(None, text.split(" ")))


def word_ends(text: str) -> np.ndarray:
    """Where each word of a text ends, in characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    blank = np.append((codes == 32) | ((codes >= 9) & (codes <= 13)), True)
    return (np.flatnonzero(~blank[:-1] & blank[1:]) + 1).astype(np.int32)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block: list[str] = []
    held = 0
    for text in texts:
        block.append(text.as_py() or "")
        held += len(block[-1])
        if held >= BLOCK:
            yield block
            block, held = [], 0
    yield block


def _tabulate(block: list[str], known: WordCosts) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Words per text, and for all words in order their ends and the tokens up to each in its text."""
    words = [words_of(text) for text in block]
    known.learn(set(chain.from_iterable(words)))
    n_words = [len(own) for own in words]
    costs = np.fromiter(map(known.costs.__getitem__, chain.from_iterable(words)), np.int64, sum(n_words))
    upto = np.cumsum(costs)
    before = np.concatenate([[0], upto])[np.cumsum([0, *n_words[:-1]])]
    ends = np.concatenate([word_ends(text) for text in block] or [np.empty(0, np.int32)])
    return n_words, ends, (upto - np.repeat(before, n_words)).astype(np.int32) if block else costs.astype(np.int32)


def prefix_counts(text: Column, vocabulary: str) -> Column:
    """A struct of two arrays: ``ends`` of the words, and ``counts`` of tokens up to each."""

    @F.arrow_udf("ends array<int>, counts array<int>")
    def tabulate(texts: pa.Array) -> pa.Array:
        n_words, *columns = zip(*[_tabulate(b, word_costs(vocabulary)) for b in _blocks(texts)], strict=True)
        borders = pa.array(np.cumsum([0, *chain.from_iterable(n_words)]), pa.int32())
        lists = [pa.ListArray.from_arrays(borders, pa.array(np.concatenate(c))) for c in columns]
        return pa.StructArray.from_arrays(lists, ["ends", "counts"])

    return tabulate(text)


def total_tokens(table: Column) -> Column:
    """Tokens of the whole text."""
    counts = table["counts"]
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def words_within(table: Column, budget: int) -> Column:
    """The most first words of a text that cost at most ``budget`` tokens."""
    return F.size(F.filter(table["counts"], lambda n: n <= budget))


def characters_within(table: Column, budget: int) -> Column:
    """Where to cut a text, after a whole word, so that it costs at most ``budget`` tokens."""
    words = words_within(table, budget)
    return F.when(words > 0, F.element_at(table["ends"], words)).otherwise(0)


def tokens_until(table: Column, n_characters: Column) -> Column:
    """Tokens of the words that end within the first ``n_characters``."""
    words = F.size(F.filter(table["ends"], lambda end: end <= n_characters))
    return F.when(words > 0, F.element_at(table["counts"], words)).otherwise(0).cast("long")
