"""Minimal acyclic transducers: sorted terms as a small automaton that returns their ordinals."""

from __future__ import annotations

from array import array
from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """States share equal endings; an edge carries the number of terms that sort before those behind it.

    State ``s`` has the edges from ``first[s]`` to ``first[s + 1]``.  The last state is the start.
    """

    first: array
    ends: bytes
    labels: bytes
    targets: array
    skipped: array

    def ordinal(self, term: bytes) -> int:
        """The term's place among the sorted terms, or -1 if it is none of them."""
        state, place = len(self.ends) - 1, 0
        for label in term:
            edge = self.labels.find(label, self.first[state], self.first[state + 1])
            if edge < 0:
                return -1
            place += self.skipped[edge]
            state = self.targets[edge]
        return place if self.ends[state] else -1


def build(terms: Iterable[bytes]) -> Transducer:
    """The minimal transducer of distinct terms that come sorted by their bytes.

    A state is final once no later term can pass through it; it is then looked up among
    the states that exist, so no two states have the same endings behind them.
    """
    first, ends, labels, targets, skipped = array("q", [0]), bytearray(), bytearray(), array("q"), array("q")
    behind: list[int] = []
    known: dict[tuple, int] = {}

    def settled(is_end: bool, edges: list[tuple[int, int]]) -> int:
        shape = (is_end, *edges)
        if shape not in known:
            known[shape] = len(behind)
            n = int(is_end)
            for label, target in edges:
                labels.append(label)
                targets.append(target)
                skipped.append(n)
                n += behind[target]
            ends.append(is_end)
            first.append(len(labels))
            behind.append(n)
        return known[shape]

    # The states along the last term, from the start on: whether a term ends there, and its edges.
    path: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
    last = b""

    def settle_beyond(depth: int) -> None:
        while len(path) > depth + 1:
            (is_end,), edges = path.pop()
            path[-1][1].append((last[len(path) - 1], settled(is_end, edges)))

    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        settle_beyond(shared)
        path += [([False], []) for _ in term[shared:]]
        path[-1][0][0] = True
        last = term
    settle_beyond(0)
    (is_end,), edges = path[0]
    known.clear()
    settled(is_end, edges)
    return Transducer(first, bytes(ends), bytes(labels), targets, skipped)
