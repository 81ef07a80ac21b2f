"""Graph work on bipartite reader-book edges and on place hierarchies.

Edges are distinct ``(src, dst)`` pairs. Two-hop questions start from a seed set and join
seed-side edges first, so work grows with the seeds' neighbourhoods, not with all pairs of the
graph. Hierarchies are closed by joins that double the distance covered, and connected components
by linking neighbours to ever smaller nodes. Both take a few rounds however long the paths are, and
checkpoint between them to keep plans short and survive lost executors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellflow.operators.joins import floor_lookup
from cellflow.operators.ordering import top_k_per_group
from cellflow.session import stored, work_root

#: Pairs of a seed and an item that one task counts, on average.
TASK_PAIRS = 1 << 20


def edges_from_cells(cells: DataFrame, src: str = "row_key", dst: str = "qualifier") -> DataFrame:
    """Distinct ``(src, dst)`` pairs of a cell table whose qualifiers name neighbours."""
    return cells.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def seed_neighbours(edges: DataFrame, seeds: DataFrame | Column, seed_side: str) -> DataFrame:
    """``(seed, other)`` edges whose ``seed_side`` end is a seed. Seeds are a predicate on the
    seed column or a DataFrame with one column of ids."""
    other_side = "dst" if seed_side == "src" else "src"
    if isinstance(seeds, Column):
        hits = edges.where(seeds)
    else:
        ids = seeds.select(F.col(seeds.columns[0]).alias(seed_side)).distinct()
        hits = edges.join(ids, seed_side, "left_semi")
    return hits.select(F.col(seed_side).alias("seed"), F.col(other_side).alias("other"))


def related_items(edges: DataFrame, seeds: DataFrame | Column) -> DataFrame:
    """Item -> readers -> items: ``(seed, n_readers, item)`` for every distinct item read by a
    reader of the seed (the seed itself included)."""
    readers = seed_neighbours(edges, seeds, "dst").withColumnRenamed("other", "reader")
    n = readers.groupBy("seed").agg(F.count(F.lit(1)).alias("n_readers"))
    items = (readers.join(edges.select(F.col("src").alias("reader"), F.col("dst").alias("item")), "reader")
             .select("seed", "item").distinct())
    return items.join(n, "seed").select("seed", "n_readers", "item")


def co_readers(edges: DataFrame, seeds: DataFrame | Column) -> DataFrame:
    """User -> items -> readers: ``(seed, n_items, item, reader)``; a reader appears once per
    shared item, the seed included."""
    items = seed_neighbours(edges, seeds, "src").withColumnRenamed("other", "item")
    n = items.groupBy("seed").agg(F.count(F.lit(1)).alias("n_items"))
    readers = items.join(edges.select(F.col("dst").alias("item"), F.col("src").alias("reader")), "item")
    return readers.join(n, "seed").select("seed", "n_items", "item", "reader")


def co_occurrence(edges: DataFrame, seeds: DataFrame | Column) -> DataFrame:
    """``(seed, item, count)``: how many distinct readers of the seed read each item (the seed
    included, with its own reader count).

    Seeds are dealt over the rows of a grid and items over its columns. Each reader sends a cell of the grid
    the lists of their seeds and items that belong there, and pairs are made and counted within the cell. So
    the pairs, whose number grows with the square of what a reader read, are never shuffled, and those of one
    reader, seed or item are spread over many tasks.
    """
    readers = seed_neighbours(edges, seeds, "dst").withColumnRenamed("other", "reader")
    items = edges.select(F.col("src").alias("reader"), F.col("dst").alias("item"))
    n_pairs = (readers.groupBy("reader").agg(F.count(F.lit(1)).alias("n"))
               .join(items.groupBy("reader").agg(F.count(F.lit(1)).alias("m")), "reader")
               .agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0)
    tasks = max(-(-n_pairs // TASK_PAIRS), edges.sparkSession.sparkContext.defaultParallelism)
    side = math.isqrt(tasks - 1) + 1
    rows = (readers.groupBy("reader", F.pmod(F.xxhash64("seed"), F.lit(side)).alias("row"))
            .agg(F.collect_list("seed").alias("seeds")))
    # In structs, as a list would lose an item that is null.
    columns = (items.groupBy("reader", F.pmod(F.xxhash64("item"), F.lit(side)).alias("column"))
               .agg(F.collect_list(F.struct("item")).alias("items")))
    cell = (F.col("row") * side + F.col("column")).cast("int")
    ids = edges.schema["dst"].dataType
    schema = StructType([StructField("seed", ids), StructField("item", ids), StructField("count", LongType())])
    return (rows.join(columns, "reader").select(cell.alias("cell"), "seeds", "items")
            .repartitionById(side * side, F.col("cell")).groupBy("cell").applyInArrow(_count_pairs, schema))


def _count_pairs(cell: pa.Table) -> pa.Table:
    """How many rows of ``cell (seeds, items)`` hold each pair of a seed and an item."""
    seed_lists, item_lists = (pa.concat_arrays(cell[name].chunks) for name in ("seeds", "items"))
    seeds = seed_lists.flatten().dictionary_encode()
    items = pc.struct_field(item_lists.flatten(), 0).dictionary_encode(null_encoding="encode")
    n_items = item_lists.value_lengths().to_numpy()
    # Every seed of a row meets the row's items, which follow one another from its first one.
    row = np.repeat(np.arange(len(cell)), seed_lists.value_lengths().to_numpy())
    met = n_items[row].astype("int64")
    first = (np.cumsum(n_items, dtype="int64") - n_items)[row]
    item = np.arange(met.sum()) + np.repeat(first - (np.cumsum(met) - met), met)
    width = len(items.dictionary)
    pairs = np.repeat(seeds.indices.to_numpy().astype("int64") * width, met) + items.indices.to_numpy()[item]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pa.table({"seed": seeds.dictionary.take(pa.array(pairs // width)),
                     "item": items.dictionary.take(pa.array(pairs % width)), "count": counts})


def recommendations(edges: DataFrame, seeds: DataFrame | Column, k: int = 10) -> DataFrame:
    """Top ``k`` co-read items per seed, the seed itself left out; ties by item."""
    co = co_occurrence(edges, seeds).where(F.col("item") != F.col("seed"))
    top = top_k_per_group(co, ["seed"], [F.col("count").desc(), F.col("item").asc()], k)
    return top.select("seed", F.col("rank").cast("int").alias("rank"), "item", "count")


def build_adjacency(cells: DataFrame, forward_family: str, reverse_family: str) -> tuple[DataFrame, DataFrame]:
    """Store a many-to-many relation both ways, one qualifier per neighbour.

    ``cells`` are current ``(row_key=src, qualifier=dst, value)`` cells; the forward table keeps
    them under ``forward_family``, the reverse table swaps ends under ``reverse_family``.
    """
    fwd = cells.select("row_key", F.lit(forward_family).alias("family"), "qualifier", "value")
    rev = cells.select(F.col("qualifier").alias("row_key"), F.lit(reverse_family).alias("family"),
                       F.col("row_key").alias("qualifier"), "value")
    return fwd, rev


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)``: each node of ``edges (src, dst)`` labelled by the smallest id connected to it.

    Alternates two steps on the set of edges until it no longer changes. The first links each node's
    larger neighbours to its smallest one, the second does so with its smaller neighbours. Paths
    shrink by a constant factor per round, however long they are, and the edges never grow in number.
    Each round's edges are checkpointed, so a lost executor costs one round at most.
    """
    work_root(edges.sparkSession)
    ends = edges.select("src", "dst")
    alone = ends.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"))
    links = (ends.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint())
    before, now = None, _fingerprint(links)
    while now != before:
        links = _link_smaller(_link_larger(links)).checkpoint()
        before, now = now, _fingerprint(links)
    labels = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("id")).union(alone).distinct()
    roots = roots.join(labels.select("id"), "id", "left_anti").withColumn("component", F.col("id"))
    return labels.unionByName(roots)


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    # Checkpointed, so that the join below shuffles both sides and can split a node with many links.
    least = both.groupBy("node").agg(F.min("near").alias("least")).checkpoint()
    return (both.where(F.col("near") > F.col("node")).join(least, "node")
            .select(F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    near = (links.join(least, "high").where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return near.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes, equal for equal sets."""
    code = F.xxhash64("high", "low").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(code)).first())


class HierarchyCycle(RuntimeError):
    pass


def ancestor_closure(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """``(id, ancestor, distance)`` for every ancestor reached by following existing parents.

    A parent id naming no node ends the chain. Each round doubles the distance covered, so a
    hierarchy of any depth takes a few rounds. A node that is its own ancestor fails the job.
    """
    work_root(nodes.sparkSession)
    ids = nodes.select(F.col(id_col).alias("ancestor")).distinct()
    known = (nodes.where(F.col(parent_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(parent_col).alias("ancestor"))
             .join(ids, "ancestor", "left_semi")
             .select("id", "ancestor", F.lit(1).alias("distance"))).checkpoint()
    reach = 1
    while True:
        if known.where(F.col("id") == F.col("ancestor")).limit(1).count():
            raise HierarchyCycle("the hierarchy has a cycle")
        farthest = known.where(F.col("distance") == reach).select(
            "id", F.col("ancestor").alias("mid"), F.col("distance").alias("so_far"))
        beyond = known.select(F.col("id").alias("mid"), "ancestor", "distance")
        further = (farthest.join(beyond, "mid")
                   .select("id", "ancestor", (F.col("so_far") + F.col("distance")).alias("distance"))).checkpoint()
        if not further.limit(1).count():
            return known
        known = known.unionByName(further)
        reach *= 2


def floor_co_occurrence(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request, book, item, count)``: :func:`co_occurrence` for items that may be unknown.

    Each distinct ``request`` takes the greatest known item ``<=`` it, named ``book``. One below all
    items gives no row. Requests with the same book share its counts.
    """
    # Stored, so that Spark knows it is small and doesn't shuffle the counts to join it.
    found = stored(floor_lookup(edges.select("dst"), requests, key="dst", probe="request", out="book"), "found-books")
    counts = co_occurrence(edges, found.select("book")).withColumnRenamed("seed", "book")
    return found.join(counts, "book").select("request", "book", "item", "count")


def link_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``(id, rank)``: importance of every node of ``links (src, dst)``; links from important nodes weigh more.

    A node passes ``damping`` of its rank on, in equal parts along its distinct links. The rest, and what
    nodes without links would pass on, is spread over all nodes. Ranks add up to 1.

    Each round moves what the last one brought a node one link further. If a round brings every node
    between ``low`` and ``high`` times what the last one did, so does each later round. The sum of all
    later rounds is thus known within bounds, and rounds end once these lie within ``tolerance`` of
    every rank.

    Links are dealt by their source once and stay there, so a round shuffles only nodes and what they pass on.
    """
    work_root(links.sparkSession)
    ends = links.select("src", "dst").distinct()
    degrees = ends.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    shares = ends.join(degrees, "src").select(
        F.col("src").alias("id"), "dst", (F.lit(damping) / F.col("degree")).alias("share")).checkpoint()
    dealt = _dealt_by_source(shares)
    ids = shares.select("id").union(shares.select("dst")).distinct()
    nodes = ids.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("moved")).checkpoint()
    later = None
    while later is None:
        brought = _passed_on(dealt, nodes)
        new = F.coalesce("new", F.lit(0.0))
        nodes = nodes.join(brought, "id", "left").select(
            "id", (F.col("total") + new).alias("total"), new.alias("moved"),
            F.col("moved").alias("before")).checkpoint()
        later = _later_rounds(nodes, damping, tolerance)
    dealt.unpersist()
    value = F.col("total") + later * F.col("moved")
    whole = nodes.agg(F.sum(value)).first()[0] or 1.0
    return nodes.select("id", (value / whole).alias("rank"))


def _dealt_by_source(shares: DataFrame) -> DataFrame:
    """``shares (id, dst, share)`` kept in the partitions that a join on ``id`` wants."""
    partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shares.repartition(partitions, "id").persist()


def _passed_on(dealt: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, new)``: what each node gets along its links from what ``nodes`` got in the last round."""
    return (dealt.join(nodes.where("moved > 0").select("id", "moved"), "id")
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("moved")).alias("new")))


def _later_rounds(nodes: DataFrame, damping: float, tolerance: float) -> float | None:
    """What all later rounds bring, as a multiple of the last one, or None if it is not yet known well enough."""
    ratio = F.when(F.col("before") > 0, F.col("moved") / F.col("before"))
    low, high, weight, moved = nodes.agg(
        F.min(ratio), F.max(F.when(F.col("before") > 0, ratio).when(F.col("moved") > 0, float("inf"))),
        F.max(F.col("moved") / F.col("total")), F.sum("moved")).first()
    if not moved or moved * damping / (1 - damping) <= tolerance:
        return 0.0
    if high >= 1:
        return None
    least, most = low / (1 - low), high / (1 - high)
    return (least + most) / 2 if weight * (most - least) / 2 <= tolerance else None
