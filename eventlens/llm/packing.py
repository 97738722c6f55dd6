"""Packing of texts into training sequences of a fixed length.

Best fit under conflicts: each text goes to the sequence with the least room that
still holds it and has neither a copy of it nor too much of its source. Sequences
are ordered by the room they have left and carry bitmaps of their sources and
duplicate clusters; the search goes on to the next larger room until one fits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import result_type


def pack(lengths: list[int], marks: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of every item; items that share a bit of their marks never share a sequence.

    Items are placed in the order given. Lengths are between 1 and ``capacity``.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by the room they have left
    filled, taken, open_rooms = [], [], 0
    where, offsets = [], []
    for length, mark in zip(lengths, marks, strict=True):
        larger, room, place = open_rooms >> length, length, -1
        while larger:
            step = (larger & -larger).bit_length() - 1
            room += step
            at = next((i for i, b in enumerate(rooms[room]) if not taken[b] & mark), -1)
            if at >= 0:
                place = rooms[room].pop(at)
                if not rooms[room]:
                    open_rooms ^= 1 << room
                break
            larger, room = larger >> step + 1, room + 1
        if place < 0:
            place, room = len(filled), capacity
            filled.append(0)
            taken.append(0)
        where.append(place)
        offsets.append(filled[place])
        filled[place] += length
        taken[place] |= mark
        if room > length:
            rooms[room - length].append(place)
            open_rooms |= 1 << room - length
    return where, offsets


def _marks(sources: np.ndarray, clusters: np.ndarray, per_source: int) -> list[int]:
    """One bit for the item's turn within its source, one for its cluster if that has other members."""
    _, source = np.unique(sources, return_inverse=True)
    _, cluster, n = np.unique(clusters, return_inverse=True, return_counts=True)
    turn, seen = [], {}
    for s in source.tolist():
        seen[s] = seen.get(s, -1) + 1
        turn.append(s * per_source + seen[s] % per_source)
    bit = np.where(n > 1, np.cumsum(n > 1) - 1, -1)[cluster].tolist()
    base = (int(source.max()) + 1) * per_source if len(source) else 0
    return [1 << t | (1 << base + c if c >= 0 else 0) for t, c in zip(turn, bit, strict=True)]


def pack_documents(docs: DataFrame, length: Column, cluster: Column, capacity: int = 32_768, per_source: int = 8, group_rows: int = 4096, id_column: str = "doc_id") -> DataFrame:
    """``id_column, piece, start, length, sequence, offset``: where every part of every text goes.

    A text longer than ``capacity`` is cut into full pieces, which have a sequence each,
    and a rest. Texts of length 0 or null have one row without a sequence. ``sequence``
    never holds two members of a ``cluster`` nor more than ``per_source`` texts of a
    source. Rows are dealt out at random into groups of about ``group_rows``, which
    are packed apart, so a source or cluster of any size is spread over all of them.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.coalesce(length, F.lit(0)).cast("long").alias("size"), F.coalesce(cluster, F.lit(0)).alias("cluster"))
    groups = max(1, math.ceil(docs.count() / group_rows))
    spread = rows.withColumn("group", F.pmod(F.xxhash64("id", "cluster", "size"), F.lit(groups)))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("id", "ascending"), ("cluster", "ascending")])
        size = group["size"].to_numpy()
        full, rest = size // capacity, size % capacity
        holds = np.flatnonzero(rest)
        holds = holds[np.argsort(-rest[holds], kind="stable")]
        sources = group["source"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        where, offset = pack(rest[holds].tolist(), _marks(sources[holds], group["cluster"].to_numpy()[holds], per_source), capacity)
        used = max(where, default=-1) + 1
        own = np.repeat(np.arange(len(size)), full)
        piece = np.arange(len(own)) - np.repeat(np.cumsum(full) - full, full)
        none = np.flatnonzero(size == 0)
        row = np.concatenate([own, holds, none])
        part = np.concatenate([piece, full[holds], 0 * none])
        first = group["group"][0].as_py() << 32
        sequence = np.concatenate([first + used + np.arange(len(own)), first + np.array(where, np.int64), 0 * none])
        empty = np.arange(len(row)) >= len(row) - len(none)
        return pa.table({
            "id": group["id"].take(pa.array(row)), "piece": pa.array(part, pa.int32()), "start": part * capacity,
            "length": np.concatenate([np.full(len(own), capacity), rest[holds], 0 * none]),
            "sequence": pa.array(sequence, mask=empty), "offset": pa.array(np.concatenate([0 * own, np.array(offset, np.int64), 0 * none]), mask=empty),
        })

    return spread.groupBy("group").applyInArrow(place, result_type(docs, id_column, "piece int, start long, length long, sequence long, offset long")).withColumnRenamed("id", id_column)


def copy_cluster(text: Column) -> Column:
    """Cluster of texts that are equal but for case and white space."""
    return F.xxhash64(F.regexp_replace(F.lower(text), r"\s+", " "))
