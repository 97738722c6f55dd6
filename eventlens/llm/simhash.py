"""SimHash near-duplicates: fingerprints within a few bits of each other, found through vantage points.

A vantage point splits fingerprints into those within a radius of it and those
beyond. By the triangle inequality two fingerprints at most ``bits`` apart can
only be parted if the farther one lies within ``bits`` beyond the radius, so those
alone are put on both sides. The first splits deal the fingerprints out to shards;
each shard goes on splitting until groups are small enough to compare directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import as_text, column, output, result_type, steps
from eventlens.llm.components import connected_components, saved

_SMALL = 192


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: max(1, len(words) - shingle + 1)].tolist()
    stops = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id") -> DataFrame:
    """``id_column, fingerprint`` (a long that holds 64 bits) for every row.

    A bit is 1 if it is set in over half of the XXH64 hashes (seed 42) of the text's
    word shingles, repeats included. Words are runs without ASCII white space, with
    A-Z in lower case. A text shorter than a shingle is one shingle; null and blank
    texts have fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            got = column(batch, "id")
            texts = as_text(column(batch, "text")).cast(pa.large_binary())
            prints = np.array([_fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield output(pa.schema([pa.field("id", got.type), ("fingerprint", pa.int64())]), got, prints)

    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(compute, result_type(docs, id_column, "fingerprint long")).withColumnRenamed("id", id_column)


def _far(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _vantage(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """The point from which distances differ most, and their median."""
    tried = rng.choice(points, min(8, len(points)), replace=False)
    seen = points if len(points) <= 1024 else rng.choice(points, 1024, replace=False)
    best = max(tried, key=lambda v: float(_far(seen, v).std()))
    return best, int(np.median(_far(seen, best)))


def _tree(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a complete binary tree; the children of node i are 2i+1 (near) and 2i+2."""
    rng = np.random.default_rng(0)
    points, radii = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 64, np.int64)
    held = {0: sample}
    for node in range(2**depth - 1):
        own = held.pop(node)
        if len(own):
            points[node], radii[node] = _vantage(own, rng)
        near = _far(own, points[node]) <= radii[node]
        held[2 * node + 1], held[2 * node + 2] = own[near], own[~near]
    return points, radii


def _links(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect distinct points wherever a chain of steps of at most ``bits`` does."""
    rng = np.random.default_rng(0)
    root = np.arange(len(points))

    def join(pairs: list[np.ndarray]) -> None:
        nonlocal root
        a, b = np.concatenate(pairs, axis=1)
        while (open_ := root[a] != root[b]).any():
            a, b = a[open_], b[open_]
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root != (up := root[root])).any():
                root = up

    stack, found, held = [np.arange(len(points))], [], 0
    while stack:
        own = stack.pop()
        if len(own) > _SMALL:
            vantage, radius = _vantage(points[own], rng)
            far = _far(points[own], vantage)
            near, beyond = own[far <= radius + bits], own[far > radius]
            if max(len(near), len(beyond)) < 0.95 * len(own):
                stack += [near, beyond]
                continue
        for at in range(0, len(own), 256):
            a, b = np.nonzero(_far(points[own[at : at + 256], None], points[own]) <= bits)
            keep = at + a < b
            found.append(np.stack([own[at + a[keep]], own[b[keep]]]))
            held += int(keep.sum())
            if held > 1_000_000:
                join(found)
                found, held = [], 0
    if found:
        join(found)
    linked = np.flatnonzero(root != np.arange(len(points)))
    return points[linked], points[root[linked]]


def simhash_links(fingerprints: DataFrame, bits: int = 2, shard_rows: int = 30_000, max_depth: int = 16) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints (column ``fingerprint``) that connect all pairs at most ``bits`` apart.

    The tree that deals out the shards is fitted on a sample of at most a few
    hundred thousand fingerprints and has at most ``2**max_depth`` leaves, so what is
    sent to every task is bounded. Every fingerprint is searched.
    """
    total = fingerprints.count()
    depth = min(max_depth, max(0, math.ceil(math.log2(max(1, total / shard_rows)))))
    share = min(1.0, 64 * 2**depth / max(total, 1))
    chosen = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30))) if depth else fingerprints.limit(0)
    sample = np.array([r[0] for r in chosen.collect()], np.int64).view(np.uint64)
    vantage, radii = _tree(sample, depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = column(batch, "fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            node = np.zeros(len(points), np.int64)
            for _ in range(depth):
                far = _far(points, vantage[node])
                both = np.flatnonzero((far > radii[node]) & (far <= radii[node] + bits))
                node, points = np.concatenate([2 * node + 1 + (far > radii[node]), 2 * node[both] + 1]), np.concatenate([points, points[both]])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(points.view(np.int64))], ["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        a, b = _links(np.unique(shard["fingerprint"].to_numpy()).view(np.uint64), bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return fingerprints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long").groupBy("shard").applyInArrow(search, "a long, b long")


def simhash_components(docs: DataFrame, shingle: int = 3, bits: int = 2, id_column: str = "doc_id") -> DataFrame:
    """``id_column, fingerprint, component_id``: the smallest id reachable over fingerprints at most ``bits`` apart.

    Equal fingerprints are one node, so a group of copies of any size costs one row
    in the search. Rows with a null id take part and get their component's id, which
    is null only if no member has an id.
    """
    prints = saved(simhash_fingerprints(docs, shingle, id_column), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "fingerprint-nodes")
    members = connected_components(simhash_links(nodes, bits)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(id_column, "fingerprint", "component_id")
