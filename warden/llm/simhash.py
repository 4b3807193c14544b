"""Near-duplicate documents by SimHash, found through popcounts of segments.

A fingerprint is cut into 16 segments of 4 bits. The numbers of set bits in them
form a point with 16 whole coordinates, and the Manhattan distance of two points
is at most the Hamming distance of their fingerprints. So fingerprints that link
lie on grid cells at most 2 apart. Each distinct fingerprint enters its own cell
and those one step away; two that link meet in a cell between them, where their
bits are compared exactly.

Equal fingerprints are one point, so copies cost nothing. A fingerprint has no
more than 2,080 others within 2 bits, so the links grow with the fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warden.llm.components import connected_components
from warden.operators.skew import find_hot_keys, salted_join
from warden.session import materialize

SHINGLE_WORDS = 3
SEED = 42
TEXT_SLICE = 1 << 20  # bytes of a text that are cut into words at a time
WORD_GAP = re.compile(rb"[ \t-\r]")

SEGMENTS = range(0, 64, 4)


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints differ in 2 bits or fewer.

    `docs` needs doc_id (long) and text; other columns are ignored. Returns
    doc_id, fingerprint (long) and component_id, the smallest doc_id reachable by
    links.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Each row of a repeated doc_id keeps its own fingerprint and links. A row
    without doc_id gets the component of an equal fingerprint that has one, else
    null. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialize(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    points = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(points.where("first is not null")))
    known = points.join(groups, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    known = materialize(known.distinct(), "fingerprint-components")
    found = salted_join(prints, known, "fingerprint", "doc_id", hot=find_hot_keys(prints, "fingerprint"))
    return found.select("doc_id", "fingerprint", "component_id")


def near_links(points: DataFrame) -> DataFrame:
    """Links (a, b) between the `first` ids of fingerprints that differ in 2 bits or fewer."""
    cell = segment_popcounts(F.col("fingerprint"))
    one = [F.lit(1 << s).cast("long") for s in SEGMENTS]
    count = [F.shiftrightunsigned(cell, s).bitwiseAND(F.lit(7)) for s in SEGMENTS]
    own = [F.struct(F.lit(0).alias("step"), cell.alias("cell"))]
    up = [F.when(c < 4, F.struct(F.lit(i).alias("step"), (cell + o).alias("cell"))) for i, (c, o) in enumerate(zip(count, one), 1)]
    down = [F.when(c > 0, F.struct(F.lit(-i).alias("step"), (cell - o).alias("cell"))) for i, (c, o) in enumerate(zip(count, one), 1)]

    def entries(steps: list[Column]) -> DataFrame:
        entered = points.select("fingerprint", "first", F.explode(F.array(*steps)).alias("at")).where("at is not null")
        return entered.select(F.col("at.cell").alias("cell"), F.col("at.step").alias("step"), "fingerprint", "first")

    # Two cells one step apart meet in one of them, cells two steps apart in the one
    # between, which one of the two reaches by a step up. Equal cells meet at home.
    # The planner sizes both sides as if each fingerprint had one entry, so the join
    # is told not to broadcast them.
    left = entries(own + up)
    right = entries(own + up + down).select("cell", *[F.col(c).alias(f"other_{c}") for c in ("step", "fingerprint", "first")])
    met = salted_join(left, right, "cell", "fingerprint", "inner", hot=find_hot_keys(left, "cell"), hint="merge")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))) <= 2
    met = met.where("step = 0 or step <> other_step").where(near & F.expr("first <> other_first"))
    return met.select(F.col("first").alias("a"), F.col("other_first").alias("b"))


def segment_popcounts(fingerprint: Column) -> Column:
    """The number of set bits (0 to 4) of each 4-bit segment, in the place of that segment."""
    lowest = F.lit(0x1111111111111111)
    first, *others = [F.shiftrightunsigned(fingerprint, bit).bitwiseAND(lowest) for bit in range(4)]
    return sum(others, first)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [simhash((text.as_py() or "").encode()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
        )


def simhash(text: bytes) -> int:
    """The bits that are set in over half of the XXH64 values of a text's shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. A text with fewer words than a shingle is one shingle; without
    words it has fingerprint zero.
    """
    votes, total = np.zeros(64, dtype=np.int64), 0
    for shingles in _shingles(text):
        values = _hashes(shingles)
        votes += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(values)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def _hashes(shingles: Iterator[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")


def _shingles(text: bytes) -> Iterator[Iterator[bytes]]:
    """All shingles in order, in slices, so that a long text is never held as words at once."""
    words: list[bytes] = []
    start, cut_before = 0, False
    while start < len(text):
        gap = WORD_GAP.search(text, start + TEXT_SLICE)
        stop = gap.start() if gap else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= SHINGLE_WORDS:
            yield map(b" ".join, zip(*[words[i:] for i in range(SHINGLE_WORDS)]))
            words, cut_before = words[1 - SHINGLE_WORDS :], True
        start = stop
    if words and not cut_before:
        yield iter([b" ".join(words)])
