"""Words of a text, as lower-case bytes, in blocks of bounded size.

Only A-Z are lower-cased.  Every character outside ASCII belongs to a word; within
ASCII, letters do, and digits if asked.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of text that are split into words at once.
BLOCK = 1 << 20


def _word_bytes(kept: str) -> bytes:
    """A translation table that lower-cases A-Z and turns ASCII characters not in ``kept`` into blanks."""
    lowered = [ord(chr(b).lower()) if b < 128 else b for b in range(256)]
    return bytes(b if b >= 128 or chr(b) in kept else 32 for b in lowered)


LETTERS = _word_bytes("abcdefghijklmnopqrstuvwxyz")
LETTERS_AND_DIGITS = _word_bytes("abcdefghijklmnopqrstuvwxyz0123456789")


def word_blocks(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, a block at a time; none for null."""
    plain = (text or b"").translate(table)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + BLOCK)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
