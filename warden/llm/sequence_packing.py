"""Packing of tokenised documents into sequences of fixed length.

Hierarchical residual packing: every task packs its share of the pieces best-fit,
largest first, and emits its nearly full bins. The underfull bins become items
themselves and are packed best-fit again, round after round, until no two of them
fit together.

After a round, no two bins of the same task fit together, so each task has left
at most one that is no more than half full. Only these can still merge, and if
they can at all, then with the emptiest of the others: no more than so many of
both go into the next round. Tasks hold a bounded number of bins, whatever the input.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warden.session import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES_PER_TASK = 50_000  # many to choose from: tasks with few pieces fill their bins badly
BINS_PER_TASK = 20_000
BINS_PER_BATCH = 512
FLUSH_TOKENS = 500_000


def packed_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of `token_pieces` with their sequence_id and offset.

    Only the lengths go through the packing rounds; the token ids are written
    once and meet their places at the end, so no task holds many of them.
    """
    pieces = token_pieces(docs, capacity, tokenizer_dir).withColumn("row", F.monotonically_increasing_id())
    pieces = materialize(pieces, "token-pieces")
    places = pack(pieces.select("row", "length"), capacity).select("row", "offset", "sequence_id")
    return pieces.join(places, "row").drop("row")


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each document, ended by id 0 and cut into pieces of at most `capacity`.

    Returns doc_id, piece (from 0), start (the document's ids before the piece),
    length and ids (little-endian unsigned 32-bit). Only documents longer than
    `capacity` are cut: all their pieces are full except possibly the first. A
    null or empty text is one piece with the end id alone. `tokenizer_dir`
    holds byte_bpe_50k.tiktoken on every machine and defaults to TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_cut_tokens(ranks, capacity), "doc_id long, piece int, start long, length long, ids binary")


def _cut_tokens(ranks_path: str, capacity: int) -> Callable:
    def encoding():
        import base64

        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return tiktoken.Encoding(
            "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding().encode_to_numpy
        names = ["doc_id", "piece", "start", "length", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), 0).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                    out.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                held += len(ids)
                if held >= FLUSH_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return run


def pack(pieces: DataFrame, capacity: int = 2048, slack: int | None = None) -> DataFrame:
    """Place pieces into sequences of at most `capacity` tokens, until no two sequences would fit into one.

    `pieces` needs length (1 to `capacity`); all its columns stay, and
    sequence_id (long) and offset (long, gapless from 0) are added. Equal rows
    are placed one by one. A bin with at most `slack` free tokens (by default
    1/256 of the capacity) is emitted at once, though a very short piece might
    still fit. An empty table stays empty; lengths out of range fail.
    """
    slack = capacity // 256 if slack is None else slack
    names = [c for c in pieces.columns if c not in ("offset", "sequence_id")]
    pieces = materialize(pieces, "pieces-to-pack")
    items = pieces.repartition(1 + pieces.count() // PIECES_PER_TASK).select(
        F.col("length").cast("long").alias("used"), F.array(F.struct(*names, F.lit(0).cast("long").alias("offset"))).alias("members")
    )
    schema = items.schema
    done: list[DataFrame] = []
    tasks = None
    while True:
        bins = items.mapInArrow(_best_fit(capacity), schema).withColumn("bin", F.monotonically_increasing_id())
        bins = materialize(bins, "bins")
        done.append(bins.where(F.col("used") >= capacity - slack))
        left = bins.where(F.col("used") < capacity - slack)
        half_full = left.where(F.col("used") <= capacity // 2).count()
        place = F.struct("used", "bin")
        last = left.select(place.alias("place")).orderBy("place").limit(2 * half_full).agg(F.max("place")).first()[0]
        if tasks == 1 or last is None:
            done.append(left)
            break
        again = (F.col("used") < last.used) | ((F.col("used") == last.used) & (F.col("bin") <= last.bin))
        done.append(left.where(~again))
        tasks = -(-2 * half_full // BINS_PER_TASK)
        items = left.where(again).select(*schema.names).repartition(tasks)
    sequences = done[0]
    for part in done[1:]:
        sequences = sequences.unionAll(part)
    sequences = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return sequences.select("sequence_id", F.explode("members").alias("member")).select("member.*", "sequence_id")


def _best_fit(capacity: int) -> Callable:
    """Pack a partition's items into bins; an item is a list of members that stay together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = pa.Table.from_batches(found) if (found := list(batches)) else None
        if items is None or not len(items):
            return
        bins = np.array(best_fit(items.column("used").to_pylist(), capacity))
        members = items.column("members").combine_chunks()
        del items, found
        order = np.argsort(bins, kind="stable")
        cuts = np.searchsorted(bins[order], np.arange(0, bins.max() + 1 + BINS_PER_BATCH, BINS_PER_BATCH))
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last > first:
                yield _bins(members.take(pa.array(order[first:last])), bins[order[first:last]])

    return run


def _bins(members: pa.ListArray, bins: np.ndarray) -> pa.RecordBatch:
    """One row for each bin, given the members of its items in order of bins."""
    in_item = np.diff(members.offsets.to_numpy())
    members = members.flatten()
    owner = np.repeat(bins, in_item)
    lengths = members.field("length").to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(lengths) - lengths
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    counts = np.diff(np.append(starts, len(owner)))
    offset = pa.array(before - np.repeat(before[starts], counts), pa.int64())
    fields = list(members.type)
    columns = [offset if f.name == "offset" else members.field(i) for i, f in enumerate(fields)]
    packed = pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(owner)), pa.int32()), pa.StructArray.from_arrays(columns, fields=fields)
    )
    return pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(lengths, starts), pa.int64()), packed], ["used", "members"])


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin number of each item: largest first, each into the fullest bin that still takes it."""
    if min(sizes) < 1 or max(sizes) > capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r tokens of room
    placed, bins = [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number, bins = capacity, bins, bins + 1
        placed[item] = number
        with_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return placed
