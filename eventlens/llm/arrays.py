"""Whole columns of text as flat byte arrays, so that a task works on many texts per numpy call.

A batch of texts is one ``uint8`` array of UTF-8 bytes and the offsets at which
each text starts. Words are maximal runs of bytes other than ASCII white space.
Spans are compared through 64-bit polynomial hashes, which come from one running
sum over the batch whatever the number and length of the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text that one step of a task holds as arrays. One text is never cut.
STEP_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def as_text(column: pa.Array) -> pa.Array:
    """The column with 64-bit offsets and null as the empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the start of each text plus the end of the last."""
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def steps(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = np.unique(offsets)
    opens, closes = edges[edges < len(data)], edges[edges > 0] - 1
    first[opens] = inside[1:-1][opens]
    last[closes] = inside[1:-1][closes]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 2**bits of each."""
    out = []
    for base in (_BASE, _INVERSE):
        x = np.full(1 << bits, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(max(21, int(n).bit_length()))
    return up[: n + 1], down[: n + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def running(values: np.ndarray) -> np.ndarray:
    """Running sum from which ``span_hash`` takes the hash of any span of ``values``."""
    codes = _BYTE[values] if values.dtype == np.uint8 else values
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(codes * powers(len(values))[0][: len(values)], out=total[1:])
    return total


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; equal spans have equal hashes wherever they stand."""
    return mixed((total[ends] - total[starts]) * powers(len(total) - 1)[1][starts] + (ends - starts).astype(np.uint64))


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte flag over each text."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def output(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from numpy or Arrow columns in the order of the schema."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type) if not isinstance(c, pa.Array) else c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def result_type(docs: DataFrame, id_column: str, columns: str) -> StructType:
    """``id`` with the type of the rows' own id, then ``columns`` (DDL)."""
    return StructType([StructField("id", docs.schema[id_column].dataType), *StructType.fromDDL(columns)])
