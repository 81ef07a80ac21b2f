"""Stored cell tables.

A stored table is Parquet data in the canonical cell schema, one current cell per coordinate,
partitioned by family (so selecting a family prunes whole folders) and range-sorted by row key
within each family (so key bounds skip row groups). Catalog tables add declared families and an
existence policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators.cells import CELL_COLUMNS, cells_schema


def write_cells(cells: DataFrame, path: str, mode: str = "errorifexists", partition_by_family: bool = True,
                sort_by_key: bool = True) -> None:
    """Write cells as Parquet, range-partitioned and sorted by cell address. The range bounds
    include family and qualifier, so one very wide row can span several tasks."""
    df = cells.select(*CELL_COLUMNS)
    if sort_by_key:
        df = (df.repartitionByRange("row_key", "family", "qualifier")
              # The writer keeps this order only if it starts with the partition column.
              .sortWithinPartitions(*["family"] * partition_by_family, "row_key", "family", "qualifier"))
    w = df.write.mode(mode)
    if partition_by_family:
        w = w.partitionBy("family")
    w.parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored cell table back in canonical column order."""
    return spark.read.schema(cells_schema()).parquet(path).select(*CELL_COLUMNS)


def cell_table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


class UndeclaredFamily(ValueError):
    pass


def write_table(cells: DataFrame, name: str, families: Sequence[str], if_exists: str = "error",
                path: str | None = None) -> DataFrame:
    """Materialise cells as the catalog table ``name`` with declared ``families``. Returns the stored table.

    ``if_exists``: ``error`` stops without changing anything, ``replace`` puts the new cells in the place of all old
    ones, ``keep`` leaves the existing table. A cell of an undeclared family fails the write (checked inside the write
    itself, so no extra pass over the data). Cells are stored grouped by family.

    Each version of a table is a folder of its own in ``path``, by default a folder of the warehouse named after the
    table. A replacement is written whole before the name passes to it, so one that fails leaves the old table as it was,
    and the new cells may be computed from the old ones. Files of earlier versions are not deleted.
    """
    spark = cells.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and if_exists == "error":
        raise FileExistsError(f"table {name} already exists")
    if not exists or if_exists == "replace":
        version = uuid.uuid4().hex[:12]
        root = path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-versions"
        new = f"{name}_new_{version}" if exists else name
        _create_table(cells, new, list(families), f"{root}/version-{version}")
        if exists:
            _take_over(spark, new, name, f"{name}_before_{version}")
    return spark.table(name).select(*CELL_COLUMNS)


def _create_table(cells: DataFrame, name: str, declared: list[str], path: str) -> None:
    checked = cells.select(
        "row_key",
        F.when(F.col("family").isin(declared), F.col("family"))
        .otherwise(F.raise_error(F.concat(F.lit("undeclared family: "), F.col("family")))).alias("family"),
        "qualifier", "value", "ts")
    (checked.repartitionByRange("family", "row_key", "qualifier")
     .sortWithinPartitions("family", "row_key", "qualifier")
     .write.mode("errorifexists").partitionBy("family")
     .option("comment", "families=" + ",".join(declared)).option("path", path)
     .format("parquet").saveAsTable(name))


def _take_over(spark: SparkSession, new: str, name: str, before: str) -> None:
    """Give the name of a table to another one. Only the catalog changes."""
    spark.sql(f"ALTER TABLE {name} RENAME TO {before}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    except Exception:
        spark.sql(f"ALTER TABLE {before} RENAME TO {name}")
        raise
    # Dropping a table that manages its own files would delete them.
    if spark.catalog.getTable(before).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {before}")


def scan(spark: SparkSession, table: str, ordered: bool = False) -> DataFrame:
    """Every cell of a catalog table or Parquet path; in row, family, qualifier order if asked."""
    df = spark.table(table) if spark.catalog.tableExists(table) else read_cells(spark, table)
    df = df.select(*CELL_COLUMNS)
    return df.orderBy("row_key", "family", "qualifier") if ordered else df


def bulk_load(df: DataFrame, path: str, id_col: str, key_format: str, family: str, value: str,
              qualifier: str = "", partitions: int | None = None, mode: str = "errorifexists") -> DataFrame:
    """Parallel load of one cell per distinct id under a formatted row key.

    Ids are de-duplicated (each written exactly once), then range-partitioned into disjoint id
    slices, one writer per slice, sorted by key inside each file. Binary values stay binary; others
    become text.
    """
    kind = "binary" if df.schema[value].dataType.typeName() == "binary" else "string"
    keyed = (df.select(F.col(id_col).alias("_id"), F.col(value).cast(kind).alias("value"))
             .dropDuplicates(["_id"]))
    cells = keyed.select(F.format_string(key_format, F.col("_id")).alias("row_key"),
                         F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                         "value", F.lit(0).cast("bigint").alias("ts"), "_id")
    sliced = (cells.repartitionByRange(partitions, "_id") if partitions
              else cells.repartitionByRange("_id"))
    sliced.sortWithinPartitions("row_key").drop("_id").write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(cells_schema(kind)).parquet(path)
