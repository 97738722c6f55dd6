"""Approximate nearest neighbours by inner product in a forest of random-projection trees.

Each tree halves the vectors again and again across random directions. A query
walks all trees at once through one priority queue, which always opens the branch
whose narrowest margin so far is best, and takes the vectors of the leaves it
reaches. Those are then ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.arrays import column
from eventlens.llm.components import saved


@dataclass(frozen=True)
class Forest:
    """Complete trees as planes; the children of node i are 2i+1 and 2i+2. ``reach`` is the longest vector's length."""

    normals: np.ndarray
    offsets: np.ndarray
    depth: int
    reach: float

    def margins(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return vectors @ self.normals[tree].T - self.offsets[tree]


def _lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """One more component that gives every vector the same length, so that near in angle means a large inner product."""
    rest = np.sqrt(np.maximum(0, reach**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def plant_forest(sample: np.ndarray, trees: int, depth: int, reach: float, seed: int = 0) -> Forest:
    """Split the sample at the median along the direction between two of its vectors, in every node."""
    rng, points = np.random.default_rng(seed), _lifted(sample, reach)
    normals = rng.normal(size=(trees, 2**depth - 1, points.shape[1]))
    offsets = np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        held = {0: np.arange(len(points))}
        for node in range(2**depth - 1):
            own = held.pop(node)
            if len(own) > 1:
                a, b = points[rng.choice(own, 2, replace=False)]
                if (a != b).any():
                    normals[tree, node] = a - b
            normals[tree, node] /= np.linalg.norm(normals[tree, node])
            at = points[own] @ normals[tree, node]
            offsets[tree, node] = np.median(at) if len(own) else 0
            held[2 * node + 1], held[2 * node + 2] = own[at <= offsets[tree, node]], own[at > offsets[tree, node]]
    return Forest(normals, offsets, depth, reach)


def _leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree, as one number over all trees."""
    lifted, rows = _lifted(vectors, forest.reach), np.arange(len(vectors))
    out = np.zeros((len(forest.normals), len(vectors)), np.int64)
    for tree in range(len(out)):
        margins, node = forest.margins(lifted, tree), np.zeros(len(vectors), np.int64)
        for _ in range(forest.depth):
            node = 2 * node + 1 + (margins[rows, node] > 0)
        out[tree] = node + tree * 2 ** (forest.depth + 1)
    return out


def _search(forest: Forest, vectors: np.ndarray, visits: int) -> Iterator[list[int]]:
    """The first ``visits`` leaves that each query reaches through the shared queue."""
    lifted = np.column_stack([vectors, np.zeros(len(vectors))])
    inner, stride = 2**forest.depth - 1, 2 ** (forest.depth + 1)
    margins = np.stack([forest.margins(lifted, t) for t in range(len(forest.normals))], axis=1)
    for own in margins.tolist():
        queue, reached = [(-math.inf, tree * stride) for tree in range(len(own))], []
        while queue and len(reached) < visits:
            narrow, at = heapq.heappop(queue)
            tree, node = divmod(at, stride)
            if node >= inner:
                reached.append(at)
                continue
            margin = own[tree][node]
            heapq.heappush(queue, (max(narrow, margin), at + node + 1))
            heapq.heappush(queue, (max(narrow, -margin), at + node + 2))
        yield reached


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` once per id: vectors that are not null or zero, hold only finite numbers and have the usual length.

    Rows without an id take no part. Of different vectors under one id the largest in array order counts.
    """
    good = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where("id is not null").where(
        "forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    )
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual["n"] if usual else 0)).groupBy("id").agg(F.max("vector").alias("vector"))


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, trees: int = 4, leaf_rows: int = 256, search_share: float = 0.3,
    sample_rows: int = 50_000, shelf_rows: int = 16_384, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, id_column, score``: the ``k`` rows found nearest to every row for which ``is_query`` (SQL over ``id``) holds.

    ``search_share`` is the part of all leaves that a query visits. 0.3 finds over 0.9
    of the true neighbours even of vectors without any clusters, the hardest case;
    clustered ones need far less. The forest is fitted on at most about
    ``sample_rows`` vectors, then every vector is indexed. Equal vectors are indexed
    once and stand for their ``k + 1`` smallest ids, the only ones that can be in a
    result. Ties go to the smaller id. Neighbouring leaves share a shelf of about
    ``shelf_rows`` vectors, so a query is sent to a shelf once and gets one ranked list
    from it, however many of its leaves it visits; larger leaves are dealt out to
    several shelves. See ``usable`` for rows that take no part.
    """
    spark = vectors.sparkSession
    rows = saved(usable(vectors, id_column, vector_column), "vectors")
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = saved(rows.withColumn("nth", order).where(F.col("nth") <= k + 1).groupBy("vector").agg(F.min("id").alias("own"), F.collect_list("id").alias("ids")), "distinct-vectors")
    asked = saved(rows.where(F.expr(is_query)).join(index.select("vector", "own"), "vector").select("id", "own"), "queries")
    size, reach = index.agg(F.count("*"), F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x))"))).first()
    depth = max(0, min(math.ceil(math.log2(max(1, size / leaf_rows))), int(math.log2(sample_rows / 32))))
    chosen = index.where(F.pmod(F.xxhash64("own"), F.lit(1 << 30)) < int(min(1.0, sample_rows / max(size, 1)) * (1 << 30))) if size else index
    sample = np.array([r[0] for r in chosen.select("vector").toLocalIterator()], np.float64)
    forest = spark.sparkContext.broadcast(plant_forest(sample, trees, depth, reach or 0.0) if len(sample) else None)
    visits = max(trees, math.ceil(search_share * trees * 2**depth))

    searched = index.join(asked.select("own").distinct(), "own", "left_semi")
    parts = max(1, math.ceil(searched.count() / shelf_rows))
    bundle = 2 ** max(0, min(depth, int(math.log2(shelf_rows * 2**depth / max(size, 1)))))
    slices = max(1, math.ceil(size / 2**depth / shelf_rows))
    cell = "shelf long, part int, own long, vector array<double>"

    def in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                piece = batch.slice(at, 2048)
                yield column(piece, "own").to_numpy(), _matrix(column(piece, "vector"))

    def cells(shelf: np.ndarray, part: np.ndarray, own: np.ndarray, values: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
        vector = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
        return pa.RecordBatch.from_pydict({"shelf": shelf, "part": pa.array(part, pa.int32()), "own": own, "vector": vector, **more})

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, values in in_steps(batches):
            for leaves in _leaves_of(forest.value, values):
                for part in range(parts):
                    yield cells((leaves + 1) // bundle * slices + own % slices, np.full(len(own), part), own, values, leaf=pa.array(leaves))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, values in in_steps(batches):
            for at in range(0, len(own), 128):
                reached = [np.sort(r) for r in _search(forest.value, values[at : at + 128], visits)]
                leaves, row = np.concatenate(reached), at + np.repeat(np.arange(len(reached)), [len(r) for r in reached])
                shelf = (leaves + 1) // bundle
                first = np.flatnonzero(np.append(True, (shelf[1:] != shelf[:-1]) | (row[1:] != row[:-1])))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(leaves)), pa.int32()), pa.array(leaves))
                for part in range(slices):
                    yield cells(shelf[first] * slices + part, own[row[first]] % parts, own[row[first]], values[row[first]], leaves=lists)

    def rank(held: pa.Table, asking: pa.Table) -> pa.Table:
        """The best ``k + 1`` vectors of the shelf for each query, and those that tie with the last of them."""
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        least = np.full((len(asking), k + 1), -np.inf)
        if len(held) and len(asking):
            held, lists = held.sort_by("leaf"), asking["leaves"].combine_chunks()
            stored, vectors, queries = held["leaf"].to_numpy(), _matrix(held["vector"]), _matrix(asking["vector"])
            leaves, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(asking)), pc.list_value_length(lists).to_numpy())
            order = np.argsort(leaves, kind="stable")
            for leaf in np.unique(stored):
                own = row[order[np.searchsorted(leaves, leaf, "left", order) : np.searchsorted(leaves, leaf, "right", order)]]
                first, last = np.searchsorted(stored, [leaf, leaf + 1])
                for at in range(0, len(own), 1024):
                    some = own[at : at + 1024]
                    scores = queries[some] @ vectors[first:last].T
                    least[some] = np.partition(np.column_stack([least[some], scores]), -(k + 1), axis=1)[:, -(k + 1) :]
                    a, b = np.nonzero(scores >= least[some, 0, None])
                    hits.append((some[a], first + b, scores[a, b]))
        a, b, scores = (np.concatenate(x) for x in zip(*hits, strict=True))
        good = scores >= least[a, 0] if len(a) else np.zeros(0, bool)
        return pa.table({"asking": asking["own"].to_numpy()[a[good]], "own": held["own"].to_numpy()[b[good]], "score": scores[good]})

    shelved = index.select("own", "vector").mapInArrow(shelve, f"{cell}, leaf long").groupBy("shelf", "part")
    found = shelved.cogroup(searched.select("own", "vector").mapInArrow(ask, f"{cell}, leaves array<long>").groupBy("shelf", "part")).applyInArrow(rank, "asking long, own long, score double")
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "own")
    near = found.groupBy("asking", "own").agg(F.max("score").alias("score")).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    near = near.join(index.select("own", "ids"), "own").select("asking", "score", F.explode("ids").alias("id"))
    lists = near.withColumn("nth", F.row_number().over(Window.partitionBy("asking").orderBy(F.desc("score"), "id"))).where(F.col("nth") <= k + 1)
    lists = lists.groupBy("asking").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "score"))).alias("near"))
    answer = asked.withColumnRenamed("own", "asking").join(lists, "asking").select(F.col("id").alias("query_id"), F.expr(f"slice(filter(near, x -> x.id <> id), 1, {k})").alias("near"))
    return answer.select("query_id", F.posexplode("near").alias("at", "hit")).select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_column), "hit.score")
