"""Jobs over the reader-book relation (``reading_cells``: row key = reader, qualifier = book), the
place hierarchy (``place_nodes``) and the network of phone calls (``call_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import graph
from cellflow.operators.cells import current_cells
from cellflow.operators.records import parse_calls
from cellflow.session import read_table, scratch_path
from cellflow.sources.cell_tables import read_cells, write_cells

# Seed books are the shared catalogue, whose ids share this prefix; seed readers end in SEED_READER_SUFFIX.
SEED_BOOK_PREFIX = "b000000"
SEED_READER_SUFFIX = "000"


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges_from_cells(read_table(spark, data_dir, "reading_cells"))


def _seed_books() -> F.Column:
    return F.col("dst").startswith(SEED_BOOK_PREFIX)


def run_related_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each seed book, its reader count and every distinct book read by any of its readers."""
    return graph.related_items(_edges(spark, data_dir), _seed_books())


def run_co_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each seed reader, their book count, each book they read and every reader of that book."""
    return graph.co_readers(_edges(spark, data_dir), F.col("src").endswith(SEED_READER_SUFFIX))


def run_book_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each seed book, how many of its readers read each other book (the seed itself included)."""
    return graph.co_occurrence(_edges(spark, data_dir), _seed_books()).select("seed", "item", "count")


def run_book_recommendations_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten books most often co-read with each seed book, the seed left out, ties broken by book id."""
    return graph.recommendations(_edges(spark, data_dir), _seed_books(), 10)


def run_build_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reader-book relation both ways as cells, one qualifier per neighbour, read back from
    storage."""
    cur = current_cells(read_table(spark, data_dir, "reading_cells"))
    fwd, rev = graph.build_adjacency(cur, "book", "user")
    out = scratch_path(spark, "adjacency")
    parts = []
    for direction, cells in (("u_b", fwd), ("b_u", rev)):
        write_cells(cells.withColumn("ts", F.lit(0).cast("bigint")), f"{out}/{direction}")
        parts.append(read_cells(spark, f"{out}/{direction}")
                     .select(F.lit(direction).alias("direction"), "row_key", "family", "qualifier", "value"))
    return parts[0].unionByName(parts[1])


def run_reader_book_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of readers and books linked by reading, each labelled by its smallest id."""
    labels = graph.connected_components(_edges(spark, data_dir))
    kind = F.when(F.col("id").startswith("r"), "reader").otherwise("book")
    return labels.select("id", kind.alias("kind"), "component")


# --- places -----------------------------------------------------------------------------------

def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "place_nodes").select("id", "name", "level", "parent_id")


def _children(places: DataFrame) -> DataFrame:
    """``(id, child, child_level, child_name)`` for places whose parent exists."""
    kids = places.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("id"), F.col("id").alias("child"), F.col("level").alias("child_level"),
        F.col("name").alias("child_name"))
    return kids.join(places.select("id"), "id", "left_semi")


def place_hierarchy(places: DataFrame) -> DataFrame:
    """Name, all-ancestor and direct-child cells ``(row_key, family, qualifier, value)``."""
    closure = graph.ancestor_closure(places)
    info = places.select(F.col("id").alias("ancestor"), F.col("level").alias("a_level"))
    names = places.select(F.col("id").alias("row_key"), F.lit("name").alias("family"),
                          F.lit("name").alias("qualifier"), F.col("name").alias("value"))
    parents = closure.join(info, "ancestor").select(
        F.col("id").alias("row_key"), F.lit("parent").alias("family"), F.col("ancestor").alias("qualifier"),
        F.col("a_level").alias("value"))
    kids = _children(places).select(F.col("id").alias("row_key"), F.lit("child").alias("family"),
                                    F.col("child").alias("qualifier"), F.col("child_level").alias("value"))
    return names.unionByName(parents).unionByName(kids)


def run_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the place cell layout: a name cell, one cell per ancestor and one per direct child."""
    cells = place_hierarchy(_places(spark, data_dir))
    out = scratch_path(spark, "place-hierarchy")
    write_cells(cells.withColumn("ts", F.lit(0).cast("bigint")), out)
    return read_cells(spark, out).select("row_key", "family", "qualifier", "value")


def run_place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every place, the ids and names of all its ancestors and of its direct children."""
    places = _places(spark, data_dir)
    closure = graph.ancestor_closure(places)
    names = places.select(F.col("id").alias("ancestor"), F.col("name").alias("other_name"))
    up = closure.join(names, "ancestor").select(
        F.col("id").alias("node"), F.lit("parent").alias("relation"), F.col("ancestor").alias("other_id"), "other_name")
    down = _children(places).select(F.col("id").alias("node"), F.lit("child").alias("relation"),
                                    F.col("child").alias("other_id"), F.col("child_name").alias("other_name"))
    return up.unionByName(down)


def run_place_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and number of places below each place at any depth, for hierarchy roll-ups."""
    places = _places(spark, data_dir)
    closure = graph.ancestor_closure(places)
    depth = closure.groupBy("id").agg(F.count(F.lit(1)).alias("depth"))
    below = closure.groupBy(F.col("ancestor").alias("id")).agg(F.count(F.lit(1)).alias("descendants"))
    return (places.select("id", "level").join(depth, "id", "left").join(below, "id", "left")
            .select("id", "level", F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))


def run_caller_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every phone number in the network of who calls whom, however often they call.

    Lines without both numbers are left out. Each rank is exact to 0.1%, and they add up to 1.
    """
    calls, _ = parse_calls(read_table(spark, data_dir, "call_lines"))
    links = calls.where("caller != '' and callee != ''").withColumnsRenamed({"caller": "src", "callee": "dst"})
    return graph.link_rank(links).select(F.col("id").alias("number"), "rank")
