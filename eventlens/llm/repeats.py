"""Long passages that occur more than once in a corpus, found on Burrows-Wheeler transforms.

Every window of ``length`` bytes has an anchor, the span inside it with the smallest
hash, so equal windows have equal anchors wherever they stand. Runs of windows with
one anchor form slices. Slices whose anchor has unique surroundings cannot hold a
repeat and stay where they are; the others are dealt out by anchor. If an anchor has
too many different slices, they are cut by the anchor's place in the window, and dealt
out by the bytes that all windows of a part have in common. Each such bundle gets its own transform, on which intervals of suffixes with a common prefix
are extended backwards, breadth first: the boundary between two suffixes is found at
the step that equals their common prefix. The search stops at ``length``. Suffixes
without a boundary between them share a window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm.arrays import as_text, column, flat, result_type, running, span_hash, steps
from eventlens.llm.components import saved

ANCHOR = 48
#: Ends a slice in a bundle. No UTF-8 text holds this byte.
_END = 0xFF
#: Bits of the filter of repeated anchors, which every task gets: 32 MB at most.
_FILTER_BITS = 1 << 28


def slices(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Every run of windows with one anchor: first window, end of windows, hashes of anchor and content, and two of its surroundings.

    A window reaches at least half its other bytes beyond one side of its anchor, so
    a run shares a window with another only if the anchor with that many bytes on the
    left or on the right is repeated. A side that the text does not have is 0.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 4
    width = length - ANCHOR + 1
    total, at = running(data), np.arange(len(data) - ANCHOR + 1)
    own, reach = span_hash(total, at, at + ANCHOR), 1
    least = own
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[: len(least) - step], least[step:]), reach + step
    whole = np.zeros(len(least) + 1, np.int8)  # windows that end in the text they start in
    long_ = np.diff(offsets) >= length
    whole[offsets[:-1][long_]] += 1
    whole[offsets[1:][long_] - length + 1] -= 1
    whole = np.cumsum(whole[:-1], dtype=np.int8)
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    new[1:-1] |= own[: len(least) - 1] == least[:-1]  # the anchor leaves; if its hash stays the least, another one like it follows
    new[offsets[:-1][offsets[:-1] < len(least)]] = True
    cuts = np.flatnonzero(new)
    starts, ends = cuts[:-1], cuts[1:]
    fits = whole[starts] == 1
    starts, ends = starts[fits], ends[fits]
    anchor = np.concatenate([at[:0], *((own[starts[i : i + 4096, None] + at[:width]] == least[starts[i : i + 4096], None]).argmax(axis=1) for i in range(0, len(starts), 4096))]) + starts
    half, text = (length - ANCHOR) // 2, np.searchsorted(offsets, starts, "right") - 1
    left, right = np.maximum(anchor - half, 0), np.minimum(anchor + ANCHOR + half, len(data))
    before = np.where(anchor - half >= offsets[text], span_hash(total, left, anchor + ANCHOR), 0)
    after = np.where(anchor + ANCHOR + half <= offsets[text + 1], span_hash(total, anchor, right) ^ np.uint64(1), 0)
    return starts, ends, least[starts], span_hash(total, starts, ends + length - 1), before, after


def _heads(text: np.ndarray) -> np.ndarray:
    """The first 8 bytes of every suffix as one number."""
    n = len(text)
    ring, keys = np.concatenate([text, text[np.arange(8) % n]]), np.zeros(n, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | ring[i : i + n]
    return keys


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Start of every suffix (the text taken as a ring), sorted by its first ``length`` (8 or more) bytes."""
    n, keys, known = len(text), _heads(text), 8
    order = np.argsort(keys).astype(np.int32)
    ordered, at, rank = keys[order], np.arange(n), np.zeros(n, np.uint32)
    while True:
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank[order[at]] = at[np.flatnonzero(new)[np.cumsum(new) - 1]]  # where the group of equals begins
        tied = ~(new & np.concatenate([new[1:], [True]]))
        at = at[tied]
        if known == length or not len(at):
            return order
        step = min(known, length - known)
        own = order[at]
        keys = rank[own].astype(np.uint64) << np.uint64(32) | rank[(own + step) % n]
        again = np.argsort(keys)
        order[at], ordered, known = own[again], keys[again], known + step


def boundaries(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """True at i if suffixes i-1 and i of ``order`` differ within their first ``length`` bytes."""
    n = len(order)
    before = text[order - 1]
    rows = np.argsort(before, kind="stable")  # row of the i-th suffix once extended backwards
    back = np.empty(n, np.int32)
    back[rows] = np.arange(n, dtype=np.int32)
    same = before[rows[1:]] == before[rows[:-1]]
    following = np.full(n, n, np.int32)
    following[rows[:-1][same]] = rows[1:][same]
    preceding = np.full(n, -1, np.int32)
    preceding[rows[1:][same]] = rows[:-1][same]
    heads = _heads(text)[order]
    change = heads[1:] ^ heads[:-1]  # the first 8 steps in one
    found = np.concatenate([[True], change != 0, [True]])
    edges = np.flatnonzero(found)
    last_byte = np.flatnonzero((change > 0) & (change < 256)) + 1
    low, high = edges[np.searchsorted(edges, last_byte) - 1], last_byte
    for _ in range(8, length):
        if not len(high):
            break
        alone = high - low == 1
        single = back[low[alone]]
        low, high = low[~alone], high[~alone]
        sizes = high - low
        own = np.repeat(np.arange(len(low)), sizes)
        row = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[own]
        new_low = np.sort(back[row[preceding[row] < low[own]]])
        new_high = np.sort(back[row[following[row] >= high[own]]]) + 1
        new_low, new_high = np.concatenate([new_low, single]), np.concatenate([new_high, single + 1])
        fresh = ~found[new_high]
        low, high = new_low[fresh], new_high[fresh]
        found[high] = True
    return found[:n]


def repeated_windows(text: np.ndarray, weight: np.ndarray, length: int) -> np.ndarray:
    """True at each byte whose window of ``length`` bytes occurs twice or more; ``weight`` counts each byte's occurrences."""
    order = suffix_order(text, length)
    group = np.cumsum(boundaries(text, order, length)) - 1
    often = np.bincount(group, weights=weight[order]) > 1
    out = np.zeros(len(text), bool)
    out[order] = often[group]
    return out


def _anchor_filter(anchors: DataFrame) -> np.ndarray:
    """One bit per hash of a repeated anchor. A full filter lets more through and changes no result."""
    bits = anchors.select(F.shiftrightunsigned("anchor", 64 - int(math.log2(_FILTER_BITS))).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 15).alias("block")).agg(F.collect_set(F.col("bit").bitwiseAND(F.lit(32767)).cast("int")).alias("set"))
    table = np.zeros(_FILTER_BITS // 8, np.uint8)
    for block, own in words.toLocalIterator():
        held = np.zeros(32768, np.uint8)
        held[own] = 1
        table[block << 12 : (block + 1) << 12] = np.packbits(held, bitorder="little")
    return table


def _keyed(docs: DataFrame, id_column: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """``key, text, row``. The key is the id with a hash of the text, so rows that share it are alike and get the same result."""
    return docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("hash")).alias("key"), "text", F.struct(F.lit(0).alias("_"), *carried).alias("row"))


def _parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, step: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, cut where its place in the window passes a multiple of ``step``: number of the run, first window, end of windows, hashes of common bytes and content.

    Equal windows have their anchor at the same place, so they fall into parts with the same common bytes.
    """
    total, width = running(data), length - ANCHOR + 1
    near = np.arange(width)
    anchor = starts + np.concatenate([near[:0], *(span_hash(total, at := starts[i : i + 4096, None] + near, at + ANCHOR).argmin(axis=1) for i in range(0, len(starts), 4096))])
    first, last = (anchor - starts) // step, (anchor - ends + 1) // step
    own = np.concatenate([np.arange(len(starts)), np.flatnonzero(first != last)])
    part = np.concatenate([first, last[first != last]])
    anchor, low, high = anchor[own], part * step, np.minimum(part * step + step, width)
    begin, end = np.maximum(starts[own], anchor - high + 1), np.minimum(ends[own], anchor - low + 1)
    return own, begin, end, span_hash(total, anchor - low, anchor - high + 1 + length), span_hash(total, begin, end + length - 1)


def _spread(rows: DataFrame, places: DataFrame, length: int, bundle_bytes: int) -> DataFrame:
    """The places with slices cut until no anchor has more than ``bundle_bytes`` of different ones. Parts of one window are all equal, so this ends."""

    names = places.columns

    def split(step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in steps(batches):
                data, offsets = flat(as_text(column(batch, "text")))
                held = column(batch, "held")
                of, wanted = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy())), held.flatten()
                start, stop = (wanted.field(i).to_numpy() + offsets[of] for i in (0, 1))
                own, begin, end, common, content = _parts(data, start, stop - length + 1, length, step)
                of = of[own]
                yield pa.RecordBatch.from_arrays([column(batch, "key").take(pa.array(of)), pa.array(begin - offsets[of]), pa.array(end - offsets[of] + length - 1), pa.array(common.view(np.int64)), pa.array(content.view(np.int64))], names)

        return run

    done, step = [], 1 << (length - ANCHOR).bit_length()
    while step > 1:
        step //= 2
        kinds = places.groupBy("anchor", "content").agg(F.max(F.col("stop") - F.col("start")).alias("size"))
        large = [r.anchor for r in kinds.groupBy("anchor").agg(F.sum("size").alias("size"), F.count("*").alias("n")).where((F.col("size") > bundle_bytes) & (F.col("n") > 1)).select("anchor").collect()]  # one for each bundle at most
        if not large:
            break
        known = F.broadcast(places.sparkSession.createDataFrame([(a,) for a in large], "anchor long"))
        done.append(places.join(known, "anchor", "left_anti").select(names))
        held = places.join(known, "anchor", "left_semi").groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("held"))
        cut = saved(rows.select("key", "text").join(held, "key").dropDuplicates(["key"]).mapInArrow(split(step), places.schema), "slices")
        places = cut.join(cut.groupBy("anchor").count().where("count > 1"), "anchor", "left_semi").select(names)
    for other in done:
        places = places.union(other)
    return places


def repeated_spans(rows: DataFrame, length: int = 200, bundle_bytes: int = 4 << 20) -> DataFrame:
    """``key, start, stop``: bytes of a text covered by strings of ``length`` bytes that also start elsewhere.

    ``rows`` has the columns ``key, text, row``. Spans of one text may touch or
    overlap. Rows with equal keys count as two texts, each a repeat of the other.
    """
    spark = rows.sparkSession

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sides = np.concatenate(slices(*flat(as_text(column(batch, "text"))), length)[4:])
            yield pa.RecordBatch.from_arrays([pa.array(sides[sides > 0].view(np.int64))], ["anchor"])

    repeated = rows.select("text").mapInArrow(anchors_of, "anchor long").groupBy("anchor").count().where("count > 1")
    known = spark.sparkContext.broadcast(_anchor_filter(repeated))  # of a fixed size
    shift = np.uint64(64 - int(math.log2(_FILTER_BITS)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            _, offsets = data = flat(as_text(column(batch, "text")))
            starts, ends, anchor, content, *sides = slices(*data, length)
            at = np.flatnonzero(np.any([(side > 0) & (known.value[side >> shift >> np.uint64(3)] >> (side >> shift & np.uint64(7)).astype(np.uint8) & 1 > 0) for side in sides], axis=0))
            text = np.searchsorted(offsets, starts[at], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [column(batch, "key").take(pa.array(text)), pa.array(starts[at] - offsets[text]), pa.array(ends[at] - offsets[text] + length - 1), pa.array(anchor[at].view(np.int64)), pa.array(content[at].view(np.int64))],
                ["key", "start", "stop", "anchor", "content"],
            )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = as_text(column(batch, "text")).cast(pa.large_binary())
            held = column(batch, "held")
            wanted = held.flatten()
            start, stop = (wanted.field(i).to_pylist() for i in (0, 1))
            own = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy())).tolist()
            whole = texts.to_pylist()
            yield pa.RecordBatch.from_arrays([*(wanted.field(i) for i in (2, 3, 4)), pa.array([whole[i][a:b] for i, a, b in zip(own, start, stop, strict=True)], pa.binary())], ["anchor", "content", "n", "slice"])

    key = rows.schema["key"]
    spans = StructType([key]).add("start", "long").add("stop", "long")
    places = saved(rows.select("key", "text").mapInArrow(cut, StructType(spans.fields).add("anchor", "long").add("content", "long")), "slices")
    places = _spread(rows, places, length, bundle_bytes)
    bundles = max(1, math.ceil((places.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0) / bundle_bytes))
    # Equal slices are one with their number. Its text is taken from the first document that has it.
    first = places.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "stop")).alias("first"))
    wanted = first.groupBy("first.key").agg(F.collect_list(F.struct("first.start", "first.stop", "anchor", "content", "n")).alias("held"))
    distinct = rows.join(wanted, "key").select("text", "row", "held").mapInArrow(take, "anchor long, content long, n long, slice binary")

    def search(bundle: pa.Table) -> pa.Table:
        held, n = bundle["slice"].combine_chunks().cast(pa.large_binary()), bundle["n"].to_numpy()
        data, offsets = flat(held)
        ends = offsets[1:] + np.arange(len(n))
        text = np.full(len(data) + len(n), _END, np.uint8)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = data
        hit = repeated_windows(text, np.repeat(n, np.diff(offsets) + 1), length)
        starts = ends - np.diff(offsets)
        hit[(ends[:, None] - np.arange(length)).ravel()] = False  # no whole window starts there
        edge = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
        a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        own = np.searchsorted(starts, a, "right") - 1
        return pa.table({"anchor": bundle["anchor"].combine_chunks().take(pa.array(own)), "content": bundle["content"].combine_chunks().take(pa.array(own)), "from": a - starts[own], "to": b - starts[own]})

    hits = distinct.withColumn("bundle", F.pmod(F.xxhash64("anchor"), F.lit(bundles))).groupBy("bundle").applyInArrow(search, "anchor long, content long, from long, to long")
    return places.select("key", "start", "anchor", "content").join(hits, ["anchor", "content"]).select(
        "key", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + length - 1).alias("stop")
    )


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", carried: tuple[str, ...] = ()) -> DataFrame:
    """``id_column, kept`` (binary)``, n_bytes, n_removed, n_spans`` for every row, and a struct ``row`` of the ``carried`` columns.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else
    is removed, be it in the same text; all strings are judged on the input. A cut may
    fall inside a character, so ``kept`` holds bytes. Null counts as the empty text.
    """
    rows = _keyed(docs, id_column, carried)
    spans = repeated_spans(rows, length).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    matched = rows.join(spans, "key", "left").select(F.col("key.id").alias("id"), "text", "row", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts, spans, out = as_text(column(batch, "text")).cast(pa.large_binary()), column(batch, "spans"), []
            for i in range(batch.num_rows):
                text, at, kept, runs = texts[i].as_py(), 0, [], 0
                for span in sorted((s["start"], s["stop"]) for s in spans[i].as_py() or ()):
                    if span[0] > at or not runs:
                        kept.append(text[at : span[0]])
                        runs += 1
                    at = max(at, span[1])
                kept = b"".join([*kept, text[at:]])
                out.append((kept, len(text), len(text) - len(kept), runs))
            got = column(batch, "id")
            yield pa.RecordBatch.from_arrays([got, *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True)), column(batch, "row")], ["id", "kept", "n_bytes", "n_removed", "n_spans", "row"])

    schema = result_type(docs, id_column, "kept binary, n_bytes long, n_removed long, n_spans long").add(matched.schema["row"])
    return matched.mapInArrow(remove, schema).withColumnRenamed("id", id_column)
