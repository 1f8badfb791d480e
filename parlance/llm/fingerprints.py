"""64-bit SimHash fingerprints of the word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from parlance.llm.buffers import IS_SPACE, LOWER, text_slices, word_bounds

SEED = 42
#: Shingles whose bits are counted at once, so that a very long text stays in bounded memory.
BLOCK = 1 << 18
#: The eight bits of a byte as eight byte-wide counters, so that up to 255 hashes add up in one word.
BIT_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def simhash(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """One unsigned fingerprint per text; 0 for a text without words.

    Letters A-Z count as small. A text shorter than a shingle is one shingle.
    """
    starts, ends, text = word_bounds(data, offsets)
    # One space after every word, nothing else between words: a shingle is then one slice.
    sizes = ends - starts + 1
    tight_starts = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=tight_starts[1:])
    tight = np.full(tight_starts[-1], 0x20, dtype=np.uint8)
    inside = np.ones(len(tight), dtype=bool)
    inside[tight_starts[1:] - 1] = False
    tight[inside] = LOWER[data[~IS_SPACE[data]]]
    n_words = np.bincount(text, minlength=len(offsets) - 1)
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    last = np.minimum(np.arange(len(starts)) + shingle_words, first_word[text + 1])
    whole = (np.arange(len(starts)) + shingle_words <= first_word[text + 1]) | (np.arange(len(starts)) == first_word[text])
    shingle_starts, shingle_ends, text = tight_starts[:-1][whole], tight_starts[last[whole]] - 1, text[whole]
    view, digest = tight.tobytes(), xxhash.xxh64_intdigest
    ones = np.zeros((len(n_words), 64), dtype=np.int64)
    for block in range(0, len(text), BLOCK):
        part = slice(block, block + BLOCK)
        hashes = np.array([digest(view[a:b], SEED) for a, b in zip(shingle_starts[part].tolist(), shingle_ends[part].tolist())], dtype="<u8")
        lanes = BIT_LANES[hashes.view(np.uint8).reshape(-1, 8)]
        own = text[part]
        turns = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        within = np.arange(len(own)) - np.repeat(turns, np.diff(np.append(turns, len(own))))
        heads = np.flatnonzero(within % 255 == 0)
        sums = np.add.reduceat(lanes, heads, axis=0).view(np.uint8).reshape(len(heads), 64)
        ones[own[turns]] += np.add.reduceat(sums, np.searchsorted(heads, turns), axis=0, dtype=np.int64)
    total = np.bincount(text, minlength=len(n_words))
    set_bits = 2 * ones > total[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def with_fingerprint(docs: DataFrame, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint, as a signed 64-bit number, in column ``name``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [simhash(data, offsets, shingle_words) for _, _, data, offsets in text_slices(batch, "text")]
            values = np.concatenate(parts) if parts else np.zeros(0, "<u8")
            yield batch.append_column(name, pa.array(values.view(np.int64)))

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, LongType())]))
