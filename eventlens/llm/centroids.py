"""Exact k-means over integer vectors with few distance computations.

Shallot search. Every vector remembers its nearest and second-nearest centroid, an
upper bound of its distance to the first and a lower bound of that to all others. Only
where the bounds leave a doubt is it looked at: the search starts from the closer of the
two remembered centroids and goes through that one's neighbours by their distance to it,
within a ball that shrinks as nearer centroids turn up. Those found in the ball are
compared by exact integer distances, so ties are told from rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import result_type

#: Largest absolute component, so that a squared distance of up to 128 components fits in 64 bits.
LARGEST = 1 << 27
#: Part by which bounds in floating point are widened, well over their rounding error.
_SLACK = 1e-9


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of integers."""
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Centroids:
    """Centroids of one round, and how far each has moved since the round before."""

    at: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.at)
        apart = np.sqrt(np.stack([squared(self.at, c) for c in self.at]).astype(float))
        apart[np.arange(k), np.arange(k)] = -1.0  # each comes first in its own list
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(apart, self.order, axis=1)

    def search(self, points: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the remembered centroids and bounds of all points up to date, in place."""
        k = len(self.at)
        if k == 1:
            return
        order = np.argsort(-self.moved)
        upper += self.moved[first]
        lower -= np.where(first == order[0], self.moved[order[1]], self.moved[order[0]])
        limit = np.maximum(lower, self.gaps[first, 0] / 2) * (1 - _SLACK)
        doubt = np.flatnonzero(~(upper * (1 + _SLACK) < limit))
        near = squared(points[doubt], self.at[first[doubt]])
        upper[doubt] = np.sqrt(near.astype(float))
        still = ~(upper[doubt] * (1 + _SLACK) < limit[doubt])
        doubt, near = doubt[still], near[still]
        if not len(doubt):
            return
        x, a, b = points[doubt], first[doubt], second[doubt]
        far = squared(x, self.at[b])
        swap = (far < near) | (far == near) & (b < a)
        a, b, near, far = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, far, near), np.where(swap, near, far)
        start, skip, reach = a.copy(), b.copy(), np.sqrt(near.astype(float))
        rows = np.arange(len(doubt))
        for step in range(k - 1):
            ball = (reach[rows] + np.sqrt(far[rows].astype(float))) * (1 + _SLACK)
            rows = rows[self.gaps[start[rows], step] <= ball]
            if not len(rows):
                break
            other = self.order[start[rows], step]
            new = other != skip[rows]
            row, other = rows[new], other[new]
            apart = squared(x[row], self.at[other])
            wins = (apart < near[row]) | (apart == near[row]) & (other < a[row])
            r = row[wins]
            b[r], far[r], a[r], near[r] = a[r], near[r], other[wins], apart[wins]
            next_best = ~wins & (apart < far[row])
            r = row[next_best]
            b[r], far[r] = other[next_best], apart[next_best]
        first[doubt], second[doubt] = a, b
        upper[doubt], lower[doubt] = np.sqrt(near.astype(float)), np.sqrt(far.astype(float))


def _assigned(vectors: DataFrame, centroids: Centroids, exact: bool) -> DataFrame:
    """The vectors with their centroid by the given ones; with ``exact`` also the squared distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            state = [batch[c].to_numpy().copy() for c in ("cluster", "second", "upper", "lower")]
            if batch.num_rows:
                centroids.search(points, *state)
            far = squared(points, centroids.at[state[0]]) if exact else np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["point"], *map(pa.array, state), pa.array(far)], names=[*batch.schema.names[:6], "distance"])

    return vectors.mapInArrow(run, vectors.schema)


def _totals(assigned: DataFrame) -> dict[int, np.ndarray]:
    """For each centroid with vectors: their number, the sum of their distances, and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, order = batch["cluster"].to_numpy(), np.argsort(batch["cluster"].to_numpy(), kind="stable")
            points = batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)
            rows = np.column_stack([np.ones(batch.num_rows, np.int64), batch["distance"].to_numpy(), points])[order]
            first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            sums = np.add.reduceat(rows, first) if len(first) else rows
            yield pa.RecordBatch.from_arrays([pa.array(cluster[order][first]), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "sums"])

    parts = assigned.select("cluster", "distance", "point").mapInArrow(run, "cluster int, sums array<long>")
    summed = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    found: dict[int, dict[int, int]] = {}
    for cluster, pos, total in summed.collect():
        found.setdefault(cluster, {})[pos] = int(total)
    return {c: np.array([sums[i] for i in range(len(sums))], object) for c, sums in found.items()}


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, size: int = 64, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``id_column, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector of ``size`` finite components.

    Components become ``floor(scale * x)``, held within ``LARGEST``. The first centroids
    are the ``k`` vectors with the smallest SHA-256 of ``seed:id``, numbered in that order.
    Every round assigns all vectors, equal distances to the smaller number, and moves each
    centroid to the floor of its vectors' mean; one without vectors stays. ``distance`` is
    squared and belongs to one last assignment. ``centroid_sha256`` is the hash of the
    centroid's components, in decimal and joined by commas.

    Vectors that are null, of another size, or hold a null, NaN or infinite component have no row.
    Repeated rows count each on its own. With fewer than ``k`` vectors there are as many
    clusters as vectors. Other columns are ignored. Only the centroids and their
    sums reach Spark's driver; what a vector remembers between rounds stays cached where it was
    computed, and is computed anew if an executor is lost.
    """
    x, key = F.col(f"`{vector_column}`"), F.col(f"`{id_column}`")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    number = lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    points = vectors.where((F.size(x) == size) & finite).select(key.alias("id"), F.transform(x, number).alias("point"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    start = [r.point for r in points.orderBy(hashed, "point").limit(k).collect()]
    schema = result_type(vectors, id_column, "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    if not start:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    at = np.array(start, np.int64)
    state = points.select(
        "id", "point", F.lit(0).alias("cluster"), F.lit(min(1, len(at) - 1)).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance")
    )
    moved, before = np.zeros(len(at)), None
    for turn in range(rounds + 1):
        state = _assigned(state, Centroids(at, moved), exact=turn == rounds).persist(StorageLevel.MEMORY_AND_DISK)
        found = _totals(state)
        if before is not None:
            before.unpersist()
        before = state
        if turn < rounds:
            to = at.copy()
            for cluster, sums in found.items():
                to[cluster] = sums[2:] // sums[0]
            moved, at = np.sqrt(squared(to, at).astype(float)), to
    inertia = {c: sums[1] for c, sums in found.items()}
    facts = [(c, inertia[c], sum(inertia.values()), ",".join(map(str, at[c].tolist()))) for c in inertia]
    centres = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centre string")
    result = state.join(F.broadcast(centres), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256"))
    return result.withColumnRenamed("id", id_column)
