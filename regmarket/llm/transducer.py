"""A vocabulary as a minimal acyclic transducer: terms go in, their lexicographic ordinals come out.

Terms that begin or end alike share states, so the vocabulary takes far less
memory than a table of its terms. Every edge carries how many terms sort before
those it leads to; added up along a term they give its ordinal.
"""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np
import zstandard


class Transducer:
    """States and edges in three arrays sorted by ``state * 256 + byte``, ready for many terms at once."""

    def __init__(self, labels: np.ndarray, targets: np.ndarray, before: np.ndarray, final: np.ndarray):
        self.labels, self.targets, self.before, self.final = labels, targets, before, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From terms in ascending order, each once.

        Only the states along the latest term are open. Those that the next
        term leaves behind can't change any more: each is replaced by an equal
        state if there is one.
        """
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        opened: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        last = b""

        def close(depth: int) -> None:
            while len(opened) > depth + 1:
                state = opened.pop()
                number = known.setdefault((state[0], *state[1]), len(known))
                if number == len(sizes):
                    sizes.append(state[0] + sum(sizes[target] for _, target in state[1]))
                opened[-1][1].append((last[len(opened) - 1], number))

        for term in terms:
            shared = next((at for at, (a, b) in enumerate(zip(last, term, strict=False)) if a != b), min(len(last), len(term)))
            close(shared)
            opened += [(False, []) for _ in range(len(term) - shared)]
            opened[-1] = (True, opened[-1][1])
            last = term
        close(0)
        states = [*known, (opened[0][0], *opened[0][1])]
        labels, targets, before = [], [], []
        for number, (final, *edges) in enumerate(states):
            earlier = int(final)
            for byte, target in edges:
                labels.append(number * 256 + byte)
                targets.append(target)
                before.append(earlier)
                earlier += sizes[target]
        return cls(np.array(labels, np.int64), np.array(targets, np.int64), np.array(before, np.int64),
                   np.array([state[0] for state in states], bool))

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """The ordinal of each term, -1 for those that are not in the vocabulary.

        All terms advance by one byte at a time, and a term is dropped where no edge goes on.
        """
        found = np.full(len(terms), -1, np.int64)
        lengths = np.array([len(term) for term in terms], np.int64)
        text = np.frombuffer(b"".join(terms), np.uint8)
        starts, going = np.cumsum(lengths) - lengths, np.arange(len(terms))
        state, total = np.full(len(terms), len(self.final) - 1, np.int64), np.zeros(len(terms), np.int64)
        depth = 0
        while len(going):
            done = lengths[going] == depth
            ending = done & self.final[state]
            found[going[ending]] = total[ending]
            going, state, total = going[~done], state[~done], total[~done]
            if not len(going) or not len(self.labels):
                break
            label = state * 256 + text[starts[going] + depth]
            edge = np.minimum(np.searchsorted(self.labels, label), len(self.labels) - 1)
            on = self.labels[edge] == label
            going, state, total = going[on], self.targets[edge[on]], total[on] + self.before[edge[on]]
            depth += 1
        return found

    def to_bytes(self) -> bytes:
        """The transducer in compressed form, for :meth:`from_bytes`."""
        out = io.BytesIO()
        np.savez(out, self.labels, self.targets, self.before, self.final)
        return zstandard.ZstdCompressor(level=1).compress(out.getvalue())

    @classmethod
    def from_bytes(cls, packed: bytes) -> Transducer:
        with np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(packed))) as arrays:
            return cls(*arrays.values())
