"""Splitting texts into words and computing a value once per distinct word of a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Words of this many are looked up together: large enough for vectorised work, small in memory.
CHUNK_WORDS = 200_000
#: Distinct words that a task remembers before it starts afresh (about 40 MB).
KEPT_WORDS = 250_000


class _Rows(dict):
    """Gives each new word the next row number and remembers it as new."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row


class WordTable:
    """Rows of ``compute(words)``, one per distinct word, computed when a word is first seen.

    ``compute`` takes a list of distinct words and returns an array with one row for each.  The
    table is a cache: it holds at most ``limit`` words and one chunk more, and never changes a result.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = KEPT_WORDS) -> None:
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        """Forget words seen once since the last time; if most were seen again, forget all."""
        rows, values = getattr(self, "rows", {}), getattr(self, "values", None)
        self.rows, self.values = _Rows(), None
        if rows:
            again = np.flatnonzero(self.uses[: len(rows)] > 1)
            if len(again) <= self.limit // 2:
                words = list(rows)
                self.rows.update(zip([words[i] for i in again.tolist()], range(len(again))))
                self.values = values[again]
        self.uses = np.zeros(0, np.int64)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The value of every word, in order."""
        if len(self.rows) > self.limit:
            self._clear()
        at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if self.rows.new:
            fresh = self.compute(self.rows.new)
            used = len(self.rows) - len(fresh)
            if self.values is None or len(self.values) < len(self.rows):
                grown = np.empty((2 * len(self.rows), *fresh.shape[1:]), fresh.dtype)
                if used:
                    grown[:used] = self.values[:used]
                self.values = grown
            self.values[used : used + len(fresh)] = fresh
            self.rows.new = []
        if self.values is None:
            return self.compute([])
        uses = np.bincount(at, minlength=len(self.rows))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        return self.values[at]


def chunks(
    texts: pa.Array, split: Callable[[bytes], list[bytes]] = bytes.split
) -> Iterator[tuple[int, int, list[bytes], np.ndarray]]:
    """Runs of whole texts as ``(first, last + 1, words, starts)``; null counts as empty.

    ``starts`` has one entry more than there are texts: text i owns ``words[starts[i]:starts[i + 1]]``.
    ``bytes.split`` cuts at space, tab, newline, vertical tab, form feed and carriage return.
    """
    first, words, starts = 0, [], [0]
    for i, text in enumerate(texts):
        words += split((text.as_py() or "").encode("utf-8", "replace"))
        starts.append(len(words))
        if len(words) >= CHUNK_WORDS:
            yield first, i + 1, words, np.array(starts)
            first, words, starts = i + 1, [], [0]
    if len(starts) > 1:
        yield first, first + len(starts) - 1, words, np.array(starts)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between consecutive ``starts``; 0 for an empty run."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(starts) > 0
    if full.any():
        total[full] = np.add.reduceat(values, starts[:-1][full], axis=0)
    return total
