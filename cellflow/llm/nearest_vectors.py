"""Nearest vectors by inner product, found with a forest of random-projection trees.

Each level of a tree cuts the vectors along one random direction, at the median of each node. A query walks
all trees at once through one priority queue: it always goes on with the node that it missed by least, and
stops once the least is more than the forest's ``reach``. The vectors of the leaves it met are then ranked by
their exact inner products.

The forest is fitted on a bounded sample, but every vector is put into a leaf of each tree. ``reach`` is
measured: it is the distance at which the queries of the sample find the wanted share of their true
neighbours there. Neighbours among all vectors are nearer than those in the sample, so the search finds no
smaller share of them. How many leaves that takes depends on the vectors: few if they form clusters, about
half if they have no structure at all.

Spark deals the vectors out by leaf. A task holds the queries of one leaf and streams its vectors past them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellflow.operators.ordering import top_k_per_group
from cellflow.session import read_table, stored

#: Vectors that the forest is fitted on.
SAMPLE = 1 << 14
#: Queries of the sample whose true neighbours tell how far a search has to reach.
TRIALS = 256
#: Vectors in a leaf, as long as the sample has ``LEAST_SAMPLE`` for each; leaves of larger tables grow.
LEAF = 2048
LEAST_SAMPLE = 16
TREES = 3
#: Share of the true neighbours that a search of the sample finds.
RECALL = 0.95
#: Inner products computed at a time.
CELLS = 1 << 22


@dataclass(frozen=True)
class Forest:
    directions: np.ndarray      # trees x levels x (width + 1)
    cuts: list[np.ndarray]      # per level: trees x nodes
    norm: float                 # greatest length of a vector in the sample
    reach: float
    sample: np.ndarray
    homes: np.ndarray           # leaf of each sampled vector in each tree

    @cached_property
    def crowds(self) -> np.ndarray:
        """How many vectors of the sample each leaf of each tree holds."""
        return np.stack([np.bincount(home, minlength=1 << len(self.cuts)) for home in self.homes.T])

    def project(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Places along the directions, as vectors x trees x levels.

        Shorter vectors get one more component that makes them as long as the longest. The nearest
        vector by angle then has the largest inner product. Queries are scaled to that length.
        """
        squares = (vectors ** 2).sum(1)
        if queries:
            vectors, last = vectors * (self.norm / np.sqrt(squares))[:, None], np.zeros(len(vectors))
        else:
            last = np.sqrt(np.maximum(self.norm ** 2 - squares, 0))
        return np.einsum("nw,tlw->ntl", np.column_stack([vectors, last]), self.directions, optimize=True)

    def leaves(self, places: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        node, tree = np.zeros(places.shape[:2], np.int64), np.arange(len(self.directions))
        for level, cuts in enumerate(self.cuts):
            node = 2 * node + (places[:, :, level] >= cuts[tree, node])
        return node

    def search(self, places: np.ndarray, least: int) -> np.ndarray:
        """Which leaves of which trees one query visits, as trees x leaves.

        It visits those within reach, and more until they hold ``least`` vectors of the sample.
        """
        met = np.zeros((len(self.directions), 1 << len(self.cuts)), bool)
        queue, held = [(0.0, tree, 0, 0) for tree in range(len(met))], 0
        while queue:
            missed, tree, level, node = heappop(queue)
            if missed > self.reach and held >= least:
                break
            if level == len(self.cuts):
                met[tree, node] = True
                held += self.crowds[tree, node]
                continue
            gap = float(places[tree, level] - self.cuts[level][tree, node])
            own = 2 * node + (gap >= 0)
            heappush(queue, (missed, tree, level + 1, own))
            heappush(queue, (missed + abs(gap), tree, level + 1, own ^ 1))
        return met

    def floors(self, queries: np.ndarray, met: np.ndarray, k: int) -> np.ndarray:
        """Per query, an inner product that ``k`` vectors in the leaves it visits are known to reach."""
        out = np.full(len(queries), -np.inf)
        step = max(1, CELLS // max(1, len(self.sample)))
        for at in range(0, len(queries) if len(self.sample) > k else 0, step):
            near = queries[at:at + step] @ self.sample.T
            for i, row in enumerate(near, at):
                row[~np.logical_or.reduce([m[home] for m, home in zip(met[i], self.homes.T, strict=True)])] = -np.inf
                # One of the k + 1 best may be the query itself.
                out[i] = np.partition(row, len(row) - k - 1)[len(row) - k - 1]
        return out


def _missed(forest: Forest, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """By how much each query misses the nearest of its neighbours' leaves; ``leaves`` is queries x neighbours x trees."""
    total, tree = np.zeros(leaves.shape), np.arange(leaves.shape[2])
    for level, cuts in enumerate(forest.cuts):
        left = len(forest.cuts) - level
        gap = queries[:, None, :, level] - cuts[tree, leaves >> left]
        total += np.where((gap >= 0) == (leaves >> (left - 1) & 1), 0, np.abs(gap))
    return total.min(2)


def fit_forest(sample: np.ndarray, n_vectors: int, k: int, recall: float = RECALL, trees: int = TREES,
               leaf: int = LEAF, seed: int = 7) -> Forest:
    """A forest for ``n_vectors`` vectors that resemble the sample. With one leaf's worth of them it is one leaf."""
    levels = 0
    while n_vectors > leaf << levels and len(sample) >= LEAST_SAMPLE << (levels + 1):
        levels += 1
    trees, width = trees if levels else 1, sample.shape[1] + 1
    random = np.random.default_rng(seed)
    blocks = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(trees * levels // width + 1)]
    directions = np.concatenate(blocks)[:trees * levels].reshape(trees, levels, width)
    norm = float(np.sqrt((sample ** 2).sum(1).max())) if len(sample) else 1.0
    cuts: list[np.ndarray] = []
    node = np.zeros((len(sample), trees), np.int64)
    places = Forest(directions, cuts, norm, 0.0, sample, node).project(sample, queries=False)
    for level in range(levels):
        cut = np.zeros((trees, 1 << level))
        for tree in range(trees):
            order = np.argsort(node[:, tree], kind="stable")
            ends = np.cumsum(np.bincount(node[:, tree], minlength=1 << level))
            for i, part in enumerate(np.split(places[order, tree, level], ends[:-1])):
                cut[tree, i] = np.median(part) if len(part) else 0.0
        cuts.append(cut)
        node = 2 * node + (places[:, :, level] >= cut[np.arange(trees), node])
    forest = Forest(directions, cuts, norm, 0.0, sample, node)
    if not levels:
        return forest
    likeness = sample[:TRIALS] @ sample.T
    np.fill_diagonal(likeness, -np.inf)
    near = np.argpartition(-likeness, min(k, len(sample) - 1) - 1, axis=1)[:, :k]
    missed = _missed(forest, forest.project(sample[:TRIALS], queries=True), node[near])
    return replace(forest, reach=float(np.quantile(missed, recall)))


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that can be searched, in double precision, and which rows they come from."""
    sizes = column.value_lengths().fill_null(0).to_numpy(False)
    rows = np.flatnonzero(sizes == width)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(False)
    vectors = flat.reshape(len(rows), width)
    good = np.isfinite(vectors).all(1) & vectors.any(1)
    return vectors[good], rows[good]


def _best(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query: the ``k`` nearest of the vectors, and others as near as the last of them."""
    found = []
    step = max(1, CELLS // max(1, len(vectors)))
    for at in range(0, len(queries), step):
        part = slice(at, at + step)
        near = queries[part] @ vectors.T
        near[query_ids[part, None] == ids] = -np.inf
        least = floors[part]
        if len(ids) > k:
            least = np.maximum(least, np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k])
        # The product of matrices may round equal vectors differently, so the margin lets ties through.
        margin = 1e-12 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        query, vector = np.nonzero((near >= (least - margin)[:, None]) & (near > -np.inf))
        score = (queries[part][query] * vectors[vector]).sum(1)
        found.append((query_ids[part][query], ids[vector], score))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _few_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Leave out copies of a vector that ``k`` other copies with smaller ids always come before."""
    marked = vectors.withColumn("a", F.xxhash64("embedding")).withColumn("b", F.xxhash64(F.lit(1), "embedding"))
    last = (top_k_per_group(marked.select("a", "b", "vec_id"), ["a", "b"], [F.col("vec_id")], k + 1)
            .where(F.col("rank") == k + 1).select("a", "b", F.col("vec_id").alias("last")))
    return (marked.join(stored(last, "copies"), ["a", "b"], "left")
            .where(F.col("last").isNull() | (F.col("vec_id") <= F.col("last"))).select("vec_id", "embedding"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL,
                    leaf: int = LEAF) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``, an array of floats or doubles; other columns are ignored. A
    query doesn't find vectors with its own id. Equal scores rank by smaller id, and rows given twice count
    once. Rows without an id, and vectors that are null, zero, not finite, or of another length than the most
    usual one, take no part.
    """
    spark = vectors.sparkSession
    vectors, queries = (t.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null and embedding is not null")
                        for t in (vectors, queries))
    # In an order that has nothing to do with the data, the first rows are a sample.
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    column = drawn.column("embedding").combine_chunks()
    sizes = column.value_lengths().to_numpy(False)
    width = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    sample = _matrix(column, width)[0] if width else np.zeros((0, 1))
    fitted = fit_forest(sample, vectors.count(), k, recall, leaf=leaf)
    forest = spark.sparkContext.broadcast(fitted)

    kind = vectors.schema["embedding"].dataType.simpleString()
    leaf_schema = f"leaf long, is_vector boolean, id long, floor double, embedding {kind}"

    def place(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        f = forest.value
        for batch in batches:
            column = batch.column("embedding")
            found, rows = _matrix(column, width)
            if not len(rows):
                continue
            places, floors = f.project(found, search), np.full(len(rows), -np.inf)
            if search:
                met = np.stack([f.search(p, (k + 1) * len(p)) for p in places])
                floors = f.floors(found, met, k)
                at, leaves = np.nonzero(met.reshape(len(met), -1))
            else:
                leaves = f.leaves(places)
                at = np.repeat(np.arange(len(rows)), leaves.shape[1])
                leaves = (leaves + (np.arange(leaves.shape[1]) << len(f.cuts))).ravel()
            taken = pa.array(rows[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaves), pa.array(np.full(len(at), not search)), batch.column("vec_id").take(taken),
                 pa.array(floors[at]), column.take(taken)], ["leaf", "is_vector", "id", "floor", "embedding"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            leaves = batch.column("leaf").to_numpy(False)
            is_vector = batch.column("is_vector").to_numpy(False)
            edges = np.flatnonzero(np.diff(leaves) | np.diff(is_vector.astype(np.int8))) + 1
            for start, end in zip([0, *edges], [*edges, len(leaves)], strict=True):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if leaves[start] != now:
                    now, held = leaves[start], []
                found, _ = _matrix(part.column("embedding"), width)
                ids = part.column("id").to_numpy(False)
                if not is_vector[start]:
                    held.append((found, ids, part.column("floor").to_numpy(False)))
                elif held:
                    held = [tuple(np.concatenate(x) for x in zip(*held, strict=True))]
                    query, vector, score = _best(held[0][0], held[0][1], held[0][2], found, ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vector), pa.array(score)],
                                                     ["query_id", "vec_id", "score"])

    placed = (_few_copies(vectors, k).mapInArrow(lambda rows: place(rows, False), leaf_schema)
              .unionByName(queries.mapInArrow(lambda rows: place(rows, True), leaf_schema)))
    # A leaf takes much more work than its bytes suggest, so Spark must not join small partitions.
    pairs = (placed.repartition(fitted.crowds.size, "leaf").sortWithinPartitions("leaf", "is_vector")
             .mapInArrow(rank, "query_id long, vec_id long, score double"))
    # A pair that met in several trees has the same score each time, so its copies share a rank.
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (pairs.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score").distinct())


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
