"""Long repeats among a few megabytes of texts, from a run-length compressed
Burrows-Wheeler transform.

Sorted suffixes that share a long prefix stand next to each other, and in
repetitive texts they are mostly preceded by the same byte, so the transform
has few runs. The match of a suffix with its neighbour is measured at the
ends of runs only. Everywhere else it is one byte shorter than the match of
the suffix before it in the text, which lets match lengths stream along.
"""

from __future__ import annotations

import numpy as np

from parlance.llm.buffers import RollingHash


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` (0 to 256) sorted by their next ``depth`` codes or more, by doubling.

    A suffix's rank is the first slot of the group of suffixes it still equals;
    only groups of several are sorted again.
    """
    n = len(codes)
    padded = np.append(codes.astype(np.uint64), np.zeros(7, np.uint64))
    key = np.zeros(n, dtype=np.uint64)
    for i in range(7):
        key = key << np.uint64(9) | padded[i:i + n]
    order, slots, width = np.argsort(key), np.arange(n), 7
    found, rank = order, np.zeros(n + 1, dtype=np.uint64)
    key = key[order]
    while True:
        heads = np.append(True, key[1:] != key[:-1])
        rank[found] = np.maximum.accumulate(np.where(heads, slots, 0))
        alone = heads & np.append(heads[1:], True)
        found, slots = found[~alone], slots[~alone]
        if width >= depth or not len(found):
            return order
        key = rank[found] << np.uint64(32) | rank[np.minimum(found + width, n)]
        again = np.argsort(key)
        found, key = found[again], key[again]
        order[slots] = found
        width *= 2


def _common(hashes: RollingHash, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b`` inside their texts."""
    most = np.minimum(ends[a] - a, ends[b] - b)
    low = np.zeros(len(a), dtype=np.int64)
    high = most.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, whether the ``length`` bytes from each position also start anywhere else in ``texts``."""
    data = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    ends = np.repeat(starts + sizes, sizes + 1)
    codes = data.astype(np.uint16) + np.uint16(1)
    codes[starts + sizes] = 0  # between texts; equals no byte
    order = suffix_order(codes, int(sizes.max()))
    before = codes[order - 1]
    run_start = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    hashes, at = RollingHash(data), np.arange(len(data))
    longest = np.zeros(len(data), dtype=np.int64)
    for own, other in ((order[run_start], order[run_start - 1]), (order[run_start - 1], order[run_start])):
        reach = np.zeros(len(data), dtype=np.int64)
        reach[own] = own + _common(hashes, ends, own, other)
        longest = np.maximum(longest, np.maximum.accumulate(reach) - at)
    repeated = (longest >= length) & (at + length <= ends)
    return [repeated[a:a + size] for a, size in zip(starts, sizes)]
