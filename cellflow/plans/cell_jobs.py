"""Jobs over the wide-column cell tables (``user_cells``, ``product_cells``, ``reading_cells``)
and the place list: upserts, stored tables, scans, filters, pivots, exports, statistics and key
layout. Raw cell tables may hold several puts per cell; every job works on current cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import filters as flt
from cellflow.operators import layout, stats
from cellflow.operators.cells import (
    CELL_COLUMNS,
    changed_cells,
    current_cells,
    export_family,
    put_cells,
    to_cells,
    to_rows,
)
from cellflow.operators.ordering import global_positions
from cellflow.session import read_table, scratch_path
from cellflow.sources import text_sinks
from cellflow.sources.cell_tables import read_cells, write_cells, write_table

# Puts at or after this instant (2025-03-07 00:00 UTC, epoch ms) form the update batch.
UPSERT_CUTOFF_MS = 1741305600000
# Split keys of the ten-range user layout and of the five-range statistics layout.
DIGIT_SPLITS = ["1", "2", "3", "4", "5", "6", "7", "8", "9"]
STAT_SPLITS = ["02", "04", "06", "08"]


def _cells(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select(*CELL_COLUMNS)


def _current(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return current_cells(_cells(spark, data_dir, table))


# --- writes and scans -------------------------------------------------------------------------

def run_cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user puts at a time cut-off into base and updates, upsert, store at a new path."""
    raw = _cells(spark, data_dir, "user_cells")
    base = raw.where(F.col("ts") < UPSERT_CUTOFF_MS)
    updates = raw.where(F.col("ts") >= UPSERT_CUTOFF_MS)
    out = scratch_path(spark, "cell-upsert")
    write_cells(put_cells(base, updates), out)
    return read_cells(spark, out)


def run_write_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current product cells as a new named cell table with the ``productinfo`` family; an
    existing table of that name is refused."""
    name = "product_cells_" + scratch_path(spark, "t").rsplit("-", 1)[-1]
    return write_table(_current(spark, data_dir, "product_cells"), name, ["productinfo"],
                       if_exists="error", path=scratch_path(spark, "product-table"))


def run_replace_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product cells of the days before 2025-03-07 as a table, and replace it by those of the later days."""
    name = "product_versions_" + scratch_path(spark, "t").rsplit("-", 1)[-1]
    path, puts = scratch_path(spark, "product-versions"), read_table(spark, data_dir, "product_cells")
    write_table(current_cells(puts.where(F.col("ts") < UPSERT_CUTOFF_MS)), name, ["productinfo"], path=path)
    return write_table(current_cells(puts.where(F.col("ts") >= UPSERT_CUTOFF_MS)), name, ["productinfo"], if_exists="replace", path=path)


def run_scan_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current product cell in row, family, qualifier order, numbered from 1 by a distributed global
    position."""
    cur = _current(spark, data_dir, "product_cells")
    pos = global_positions(cur, ["row_key", "family", "qualifier"], None, "position")
    return pos.select("position", *CELL_COLUMNS)


def run_cell_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells that are new or hold another value than before 2025-03-07 UTC."""
    return changed_cells(_cells(spark, data_dir, "user_cells"), UPSERT_CUTOFF_MS)


def run_entity_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``info`` cell per non-null attribute (name, level, parent) of each place, keyed by the place id."""
    places = read_table(spark, data_dir, "place_nodes")
    return to_cells(places, "id", "info", ["name", "level", "parent_id"], ts=0)


def run_cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current user cells into one typed row per user; purchase lists in either text encoding become
    arrays."""
    cur = _current(spark, data_dir, "user_cells")
    return to_rows(cur, {
        "name": ("userinfo", "name", "string"),
        "age": ("userinfo", "age", "int"),
        "city": ("userinfo", "city", "string"),
        "product_ids": ("userinfo", "productid", "list"),
    }).select("row_key", "name", "age", "city", "product_ids")


def run_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``userinfo`` family as ``row_key<TAB>text`` lines, each cell with the row's running
    ``qualifier:value`` concatenation."""
    exported = export_family(_current(spark, data_dir, "user_cells"), "userinfo", cumulative=True)
    out = scratch_path(spark, "table-export")
    exported.write.parquet(out + "-rows")
    stored = spark.read.parquet(out + "-rows")
    text_sinks.write_kv_text(stored, out, "row_key", "text")
    return stored


# --- statistics -------------------------------------------------------------------------------

def run_column_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the decimal ``userinfo:age`` values over the whole user table, as a 64-bit integer."""
    return stats.column_sum(_current(spark, data_dir, "user_cells"), "userinfo", "age")


def run_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and age sum over the whole key range (of the five-range layout) that holds one given row
    key."""
    return stats.bucket_stats(_current(spark, data_dir, "user_cells"), STAT_SPLITS, "05123",
                              "userinfo", "age", sum_name="age_sum")


def run_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and age sum over every key range touched by a start and an end key, each range counted
    whole."""
    return stats.range_stats(_current(spark, data_dir, "user_cells"), STAT_SPLITS, "03", "061",
                             "userinfo", "age", sum_name="age_sum")


def run_count_by_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows having a ``userinfo`` cell, grouped by the first four characters of the row key."""
    return stats.count_by_key_prefix(_cells(spark, data_dir, "user_cells"), "userinfo", 4)


def run_row_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct row keys of the reading table, each with the total number of distinct rows."""
    return stats.row_census(_cells(spark, data_dir, "reading_cells"))


def run_region_hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cells and value bytes per key range of the ten-range user layout, to spot hot ranges."""
    return stats.region_report(_current(spark, data_dir, "user_cells"), DIGIT_SPLITS)


# --- filters ----------------------------------------------------------------------------------

def run_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ``userinfo:name`` and ``userinfo:age`` cells of the user table."""
    return flt.select_columns(_current(spark, data_dir, "user_cells"), ["userinfo:name", "userinfo:age"])


def run_get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current cells of a few user row keys; an unknown key yields nothing."""
    return flt.get_rows(_current(spark, data_dir, "user_cells"),
                        ["000000000", "001000000", "012000000", "nosuchkey"])


def run_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells whose row key lies in the half-open range ``['010', '020')``."""
    return flt.range_scan(_current(spark, data_dir, "user_cells"), "010", "020")


def run_row_key_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells whose row key is bytewise at most ``'005'``."""
    return _current(spark, data_dir, "user_cells").where(flt.row_key_compare("<=", "005"))


def run_row_key_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells whose row key contains a match of the regular expression ``.5.0``."""
    return _current(spark, data_dir, "user_cells").where(flt.row_key_regex(".5.0"))


def run_row_key_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells whose row key contains ``77``, ignoring case."""
    return _current(spark, data_dir, "user_cells").where(flt.row_key_contains("77"))


def run_family_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the user, product and reading tables whose family name sorts below ``user``, tagged with
    their table."""
    parts = [_current(spark, data_dir, t).where(flt.family_filter("<", "user"))
             .select(F.lit(t).alias("source"), *CELL_COLUMNS)
             for t in ("user_cells", "product_cells", "reading_cells")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_qualifier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells whose qualifier is bytewise at most ``name``."""
    return _current(spark, data_dir, "user_cells").where(flt.qualifier_filter("<=", "name"))


def run_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells, from any column, whose value contains ``MIRELA`` ignoring case."""
    return _current(spark, data_dir, "user_cells").where(flt.value_contains("MIRELA"))


def run_column_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole user rows whose ``userinfo:age`` is at least 60 as text; rows without an age pass too."""
    return flt.column_value_filter(_current(spark, data_dir, "user_cells"), "userinfo", "age", ">=", "60")


def _three_predicates():
    return (flt.row_key_compare(">=", "030"), flt.row_key_compare("<=", "035"), flt.qualifier_contains("name"))


def run_filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells passing every one of three filters (two key bounds and a qualifier text)."""
    return _current(spark, data_dir, "user_cells").where(flt.filter_all(*_three_predicates()))


def run_filter_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """User cells passing at least one of the same three filters."""
    return _current(spark, data_dir, "user_cells").where(flt.filter_any(*_three_predicates()))


def run_rows_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole user rows having any cell whose value contains ``mirela``, ignoring case."""
    return flt.rows_by_value(_current(spark, data_dir, "user_cells"), "mirela")


# --- layout -----------------------------------------------------------------------------------

def run_partition_by_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the user cells out in the ten key ranges cut by the split keys 1..9, stored one folder per
    range."""
    tagged = layout.partition_by_splits(_current(spark, data_dir, "user_cells"), DIGIT_SPLITS)
    out = scratch_path(spark, "user-ranges")
    layout.write_by_ranges(tagged, out)
    return (spark.read.schema("row_key string, family string, qualifier string, value string, ts bigint, bucket int")
            .parquet(out).select(*CELL_COLUMNS, "bucket"))


def run_partition_uniform_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product row keys to 16 ranges cut by evenly spaced split points written as 10-digit hex."""
    keys = _cells(spark, data_dir, "product_cells").select("row_key").distinct()
    return layout.partition_uniform(keys, 0, 1000000000, 16)


def run_rekey_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key product cells by moving each key's last three characters to the front, spreading sequential
    ids."""
    moved = layout.rekey(_current(spark, data_dir, "product_cells"), "row_key", rotate=3)
    return moved.select("row_key", "source_key", "family", "qualifier", "value", "ts")
