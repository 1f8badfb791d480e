"""Counts that describe one text, for every text of an Arrow slice."""

from __future__ import annotations

import numpy as np

from parlance.llm.buffers import RollingHash, mix, per_text, word_bounds


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _flags("#*$%&|<>")
CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = _flags("abcdefghijklmnopqrstuvwxyz")
DIGITS = _flags("0123456789")
STOPS = _flags(".!?")
MARKS = _flags("!")
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


class TextCounts:
    """Word, line and repetition counts of the texts in one buffer.

    Windows and lines are compared by 64-bit hashes of their words or bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        self.starts, self.ends, self.text = word_bounds(data, offsets)
        self.hash = RollingHash(data)
        self.words = self.hash.of(self.starts, self.ends)
        self.n_words = np.bincount(self.text, minlength=self.n)

    def word_chars(self) -> np.ndarray:
        first = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(FIRST_BYTE[self.data], out=first[1:])
        return np.bincount(self.text, first[self.ends] - first[self.starts], self.n).astype(np.int64)

    def count(self, table: np.ndarray) -> np.ndarray:
        return per_text(table[self.data], self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """(lines with a word, those among them that equal an earlier line) per text."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(self.n), np.searchsorted(self.offsets, breaks, side="right") - 1])
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        last = np.append(text[1:] != text[:-1], True)
        ends = np.where(last, self.offsets[text + 1], np.append(starts[1:], 0) - 1)
        worded = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends, text = starts[worded], ends[worded], text[worded]
        total = np.bincount(text, minlength=self.n)
        keys = mix(self.hash.of(starts, ends) + mix(text.astype(np.uint64) + np.uint64(1)))
        _, kept = np.unique(keys, return_index=True)
        return total, total - np.bincount(text[kept], minlength=self.n)

    def repeated_words(self, width: int = 3) -> np.ndarray:
        """Words inside a window of ``width`` words that its text holds twice or more."""
        n = len(self.words) - width + 1
        if n <= 0:
            return np.zeros(self.n, dtype=np.int64)
        same = self.text[:n] == self.text[width - 1:]
        keys = mix(self.text[:n].astype(np.uint64) + np.uint64(1))
        for i in range(width):
            keys = mix(keys + self.words[i:i + n])
        at = np.flatnonzero(same)
        order = at[np.argsort(keys[at])]
        equal = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(self.words), dtype=bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        covered = twice.copy()
        for i in range(1, width):
            covered[i:] |= twice[:-i]
        return np.bincount(self.text[covered], minlength=self.n)
