"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

Words are runs of characters other than ASCII white space (space and tab to
carriage return), with A-Z lower-cased; other letters stay as they are. A
text's set holds its distinct runs of `width` words. A text with fewer words
has one element, the whole sequence; a null text or one without words has none.

The work is done on the UTF-8 bytes of many texts at once: a word's hash is a
difference of prefix sums of a polynomial over its bytes, and a shingle's hash
combines its words' hashes. Two different shingles share a hash with
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19  # the arrays of a chunk take up to a hundred times as much
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
COMBINE = np.uint64(0xD1342543DE82EF95)

_LOWER = np.arange(1, 257, dtype=np.uint64)  # byte value plus one, so that NUL counts
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of together at most `limit` bytes (or one longer text):
    index of the first, their bytes, and the byte offsets of their ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, ends: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts start and stop, and for each text the index after its last word.

    `gap` tells for each byte value whether it separates words.
    """
    word = ~gap[data]
    before = np.empty_like(word)
    before[:1] = False
    before[1:] = word[:-1]
    before[ends[:-1][ends[:-1] < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[-1:] = False
    after[:-1] = word[1:]
    after[ends[ends > 0] - 1] = False
    stops = np.flatnonzero(word & ~after) + 1
    return starts, stops, np.searchsorted(starts, ends, side="left")


class SpanHasher:
    """Hashes of any spans of the bytes, whose values `table` maps to positive numbers."""

    def __init__(self, data: np.ndarray, table: np.ndarray) -> None:
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(table[data] * powers(BASE, len(data)), out=self.total[1:])
        self.shift = powers(BASE_INVERSE, len(data))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.total[stops] - self.total[starts]) * self.shift[starts])


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the index after its last word."""
    starts, stops, bounds = word_spans(data, ends, _SPACE)
    return SpanHasher(data, _LOWER)(starts, stops), bounds


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    for _, data, ends in text_chunks(texts):
        words, bounds = word_hashes(data, ends)
        whole = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            whole = whole * COMBINE + words[k : k + len(whole)]
        whole = mix(whole)
        first = 0
        for last in bounds.tolist():
            n = last - first
            if n >= width:
                runs = np.sort(whole[first : last - width + 1])
                yield runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
            elif n:
                short = np.full(1, n, dtype=np.uint64)
                for w in words[first:last]:
                    short = short * COMBINE + w
                yield mix(~short)
            else:
                yield np.zeros(0, dtype=np.uint64)
            first = last
