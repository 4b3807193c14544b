"""Exact Jaccard join of documents on their word n-grams, as connected groups.

Two documents link when the Jaccard similarity of their shingle sets is at
least the threshold. The overlaps come from a sparse matrix product of the
document-by-n-gram incidence matrix with its own transpose, cut into blocks:

1. Texts with equal sets are one row of the matrix, so copies cost nothing.
2. A linked text shares at least the threshold of its n-grams with its partner.
   Column blocks (ranges of n-gram hashes) count for each row how many of its
   n-grams any other row has; rows below the bound leave the matrix. On most
   corpora few rows remain.
3. Remaining rows that share one of their rarest n-grams (as many of them as a
   linked pair cannot miss altogether) fall into one candidate group.
4. Each group's rows are multiplied block by block, accumulating overlap
   counts; pairs below the bound given by their sizes are discarded. A task
   returns a spanning forest of its links, never all pairs.

No step samples or caps anything: no link between different texts is lost. The
product inside one candidate group grows with the square of its number of
different texts, spread over pairs of row blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warden.llm.components import connected_components
from warden.llm.shingles import shingle_sets
from warden.session import materialize

# Sizes of the pieces that one task holds in memory at a time.
COLUMN_BLOCK_NGRAMS = 2_000_000
CHUNK_NGRAMS = 1_000_000
ROW_BLOCK_DOCS = 512
ROW_BLOCK_NGRAMS = 2_000_000
COLUMN_SLICE = 2048

# The first pass looks at the n-grams in the lower half of the hash range only;
# its bound allows for the other half, so it stays exact.
FIRST_PASS_SPAN = 1 << 63
FULL_SPAN = 1 << 64


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of `percent` or more.

    `docs` needs doc_id (long) and text; other columns are ignored. Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Null and blank texts have no shingles and link with nothing. Rows that
    repeat a doc_id count as one document. A row without doc_id gets the
    component of an equal text that has one, else null. An empty table gives an
    empty result. `docs` must return the same rows when it is read again.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, probed long, set_key long, set_id binary"
    sizes = materialize(docs.mapInArrow(_sizes(width), schema), "shingle-sizes")
    classes = sizes.where("n_shingles > 0").groupBy("set_id", "set_key", "n_shingles", "probed")
    classes = materialize(classes.agg(F.min("doc_id").alias("row_id"), F.count("*").alias("copies")), "shingle-classes")

    probed = docs.mapInArrow(_column_blocks(width, _blocks(sizes, "probed"), FIRST_PASS_SPAN), BLOCK_SCHEMA)
    shared = probed.groupBy("block").applyInArrow(_shared_counts, "chunk long, row_keys binary, shared binary")
    shared = shared.groupBy("chunk").applyInArrow(_chunk_totals, "set_key long, shared long")
    shared = shared.groupBy("set_key").agg(F.sum("shared").alias("shared"))
    missing = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    hopeful = (
        classes.join(shared, "set_key", "left")
        .where(F.coalesce("shared", F.lit(0)) >= F.col("probed") - missing)
        .select(F.col("row_id").alias("doc_id"))
        .where("doc_id is not null")
        .distinct()
    )
    rows = materialize(
        docs.join(hopeful, "doc_id", "left_semi").mapInArrow(_rows(width), "row_id long, n_shingles long, ngrams binary"),
        "incidence-rows",
    )

    links = _links(rows, percent)
    groups = connected_components(links)
    labels = (
        classes.join(groups, F.col("row_id") == F.col("node"), "left")
        .where("copies > 1 or component is not null")
        .select("set_id", F.coalesce("component", "row_id").alias("component"))
    )
    labels = materialize(labels, "shingle-components")
    return sizes.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that span every group of linked rows."""
    blocks = rows.mapInArrow(_column_blocks(None, _blocks(rows, "n_shingles"), FULL_SPAN), BLOCK_SCHEMA)
    common = materialize(
        blocks.groupBy("block").applyInArrow(_shared_ngrams, "row_id long, ngram long, documents int"), "shared-ngrams"
    )
    # A linked pair cannot miss each other in all of these rarest n-grams. Those
    # that no other row has come first in that order and are not in `common`.
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    counted = common.groupBy("row_id").agg(F.count("*").alias("shared"))
    rarest = (
        rows.groupBy("row_id").agg(F.max("n_shingles").alias("n_shingles"))
        .join(counted, "row_id")
        .where(F.col("shared") >= needed)
        .select("row_id", (F.col("shared") - needed + 1).alias("prefix"))
    )
    order = Window.partitionBy("row_id").orderBy("documents", "ngram")
    prefix = common.withColumn("place", F.row_number().over(order)).join(rarest, "row_id").where("place <= prefix")
    prefix = materialize(prefix.select("row_id", "ngram"), "rare-ngrams")
    heads = prefix.groupBy("ngram").agg(F.min("row_id").alias("head"))
    candidates = connected_components(prefix.join(heads, "ngram").select(F.col("row_id").alias("a"), F.col("head").alias("b")))
    candidates = materialize(candidates, "candidate-groups")

    members = rows.join(candidates, F.col("row_id") == F.col("node")).select("component", "row_id", "n_shingles", "ngrams")
    cuts = candidates.join(rows.select("row_id", "n_shingles"), F.col("row_id") == F.col("node")).groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / ROW_BLOCK_DOCS, F.sum("n_shingles") / ROW_BLOCK_NGRAMS)).alias("cuts")
    )
    members = members.join(cuts, "component").withColumn("cut", F.pmod(F.xxhash64("row_id"), F.col("cuts")))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    paired = paired.select(
        "component", F.least("cut", "other").alias("left"), F.greatest("cut", "other").alias("right"),
        "cut", "row_id", "n_shingles", "ngrams",
    )
    # The rows lie by component; without this shuffle one task would multiply all blocks of a large group.
    paired = paired.repartition("component", "left", "right")
    return paired.groupBy("component", "left", "right").applyInArrow(_block_product(percent), "a long, b long")


def _blocks(table: DataFrame, column: str) -> int:
    """Number of column blocks, in proportion to the n-grams."""
    return 1 + (table.agg(F.sum(column)).first()[0] or 0) // COLUMN_BLOCK_NGRAMS


def _sizes(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (len(s), int(np.searchsorted(s, np.uint64(FIRST_PASS_SPAN))), blake2b(s.tobytes(), digest_size=16).digest())
                for s in shingle_sets(batch.column("text"), width)
            ]
            n, probed, digests = zip(*found) if found else ((), (), ())
            keys = np.frombuffer(b"".join(digests), dtype=np.int64)[::2]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(probed, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(digests, pa.binary())],
                ["doc_id", "n_shingles", "probed", "set_key", "set_id"],
            )

    return run


def _rows(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["row_id", "n_shingles", "ngrams"],
            )

    return run


BLOCK_SCHEMA = "chunk long, block long, row_keys binary, own binary, known binary, ngrams binary, common binary"


def _column_blocks(width: int | None, blocks: int, span: int) -> Callable:
    """Cut the incidence matrix into column blocks.

    With a `width` the input is texts, whose rows are keyed by a digest of their
    set; else it is rows with their n-grams. An output row holds, for one block
    and one chunk of rows, the row keys, per row the number of n-grams listed
    in `ngrams` (low 32 bits) and of those known to be shared within the chunk;
    `common` lists the latter once, whatever the number of rows that have them.
    """

    def incoming(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            if width is None:
                for key, ngrams in zip(batch.column("row_id").to_pylist(), batch.column("ngrams").to_pylist()):
                    yield key, np.frombuffer(ngrams, dtype=np.uint64)
            else:
                for s in shingle_sets(batch.column("text"), width):
                    yield int.from_bytes(blake2b(s.tobytes(), digest_size=16).digest()[:8], "little", signed=True), s

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: dict[int, np.ndarray] = {}
        held = 0
        for key, ngrams in incoming(batches):
            if key not in chunk:
                chunk[key] = ngrams[: np.searchsorted(ngrams, np.uint64(span - 1), side="right")]
                held += len(chunk[key])
            if held >= CHUNK_NGRAMS:
                yield _cut(chunk, blocks, span, width is not None)
                chunk, held = {}, 0
        if held:
            yield _cut(chunk, blocks, span, width is not None)

    return run


def _cut(chunk: dict[int, np.ndarray], blocks: int, span: int, merge: bool) -> pa.RecordBatch:
    keys = np.fromiter(chunk, dtype=np.int64, count=len(chunk))
    ngrams = np.concatenate(list(chunk.values()))
    owner = np.repeat(np.arange(len(keys), dtype=np.uint32), [len(x) for x in chunk.values()])
    twice = np.zeros(len(ngrams), dtype=bool)
    if merge:
        ordered = np.sort(ngrams)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(repeated):
            at = np.minimum(np.searchsorted(repeated, ngrams), len(repeated) - 1)
            twice = repeated[at] == ngrams
    block = ((ngrams >> np.uint64(32)) * np.uint64(blocks)) // np.uint64(span >> 32)
    order = np.argsort(block.astype(np.uint16) if blocks <= 1 << 16 else block, kind="stable")
    block, owner, twice, low = block[order], owner[order], twice[order], ngrams[order].astype(np.uint32)
    cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
    chunk_id = int.from_bytes(blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)
    out: list[list] = [[] for _ in range(7)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        rows, known, values = owner[first:last], twice[first:last], low[first:last]
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        shared = np.add.reduceat(known, starts, dtype=np.uint32)
        own = np.diff(np.append(starts, len(rows))).astype(np.uint32) - shared
        row = (chunk_id, int(block[first]), keys[rows[starts]], own, shared, values[~known], np.unique(values[known]))
        for column, value in zip(out, row):
            column.append(value if isinstance(value, int) else value.tobytes())
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(out, types)], ["chunk", "block", "row_keys", "own", "known", "ngrams", "common"]
    )


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=kind)


def _document_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that a column block lists for single rows, and how often the block has each."""
    ngrams = _joined(table, "ngrams", np.uint32)
    values, counts = np.unique(np.concatenate((ngrams, _joined(table, "common", np.uint32))), return_counts=True)
    values, counts = values[counts > 1], counts[counts > 1]
    if not len(values):
        return ngrams, np.ones(len(ngrams), dtype=np.int64)
    at = np.minimum(np.searchsorted(values, ngrams), len(values) - 1)
    return ngrams, np.where(values[at] == ngrams, counts[at], 1)


def _shared_counts(table: pa.Table) -> pa.Table:
    """How many n-grams of one column block another row has too: for each chunk the counts of its rows."""
    _, counts = _document_counts(table)
    total = np.concatenate(([0], np.cumsum(counts > 1)))
    ends = np.cumsum(_joined(table, "own", np.uint32), dtype=np.int64)
    shared = np.diff(total[np.concatenate(([0], ends))]) + _joined(table, "known", np.uint32)
    sizes = [len(x) // 8 for x in table.column("row_keys").to_pylist()]
    by_chunk = [x.astype(np.uint32).tobytes() for x in np.split(shared, np.cumsum(sizes)[:-1])]
    return pa.table({"chunk": table.column("chunk"), "row_keys": table.column("row_keys"), "shared": pa.array(by_chunk, pa.binary())})


def _chunk_totals(table: pa.Table) -> pa.Table:
    """The counts of one chunk's rows, summed over the column blocks."""
    keys, place = np.unique(_joined(table, "row_keys", np.int64), return_inverse=True)
    return pa.table({
        "set_key": keys, "shared": np.bincount(place, _joined(table, "shared", np.uint32), len(keys)).astype(np.int64)
    })


def _shared_ngrams(table: pa.Table) -> pa.Table:
    """The n-grams of one column block that several rows have, with their number of rows."""
    ngrams, counts = _document_counts(table)
    rows = np.repeat(_joined(table, "row_keys", np.int64), _joined(table, "own", np.uint32))
    keep = counts > 1
    block = table.column("block")[0].as_py() << 32
    return pa.table({
        "row_id": rows[keep],
        "ngram": ngrams[keep].astype(np.int64) + block,
        "documents": np.minimum(counts[keep], 2**31 - 1).astype(np.int32),
    })


def _block_product(percent: int) -> Callable:
    """Links between the rows of one or two row blocks of a candidate group."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("row_id").to_numpy()
        sizes = table.column("n_shingles").to_numpy()
        rows = [np.frombuffer(x, dtype=np.uint64) for x in table.column("ngrams").to_pylist()]
        overlap = overlap_counts(rows)
        linked = (100 + percent) * overlap >= percent * (sizes[:, None] + sizes[None, :])
        a, b = spanning_forest(linked)
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def overlap_counts(rows: list[np.ndarray]) -> np.ndarray:
    """rows[i] and rows[j] have this many values in common: the incidence matrix times its transpose."""
    values, column, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    shared = np.flatnonzero(counts > 1)
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(rows), len(rows)), dtype=np.float32)
    for first in range(0, len(shared), COLUMN_SLICE):
        start, stop = np.searchsorted(column, (first, first + COLUMN_SLICE))
        incidence = np.zeros((len(rows), min(COLUMN_SLICE, len(shared) - first)), dtype=np.float32)
        incidence[owner[start:stop], column[start:stop] - first] = 1
        total += incidence @ incidence.T
    return total.astype(np.int64)


def spanning_forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what `linked` connects, one fewer than the members of each group."""
    left, right = [], []
    free = np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        if not free[root]:
            continue
        free[root] = False
        queue = [root]
        while queue:
            node = queue.pop()
            found = np.flatnonzero(linked[node] & free)
            free[found] = False
            left += [node] * len(found)
            right += found.tolist()
            queue += found.tolist()
    return left, right
