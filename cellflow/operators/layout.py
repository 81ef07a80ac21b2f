"""Key design and physical layout of cell tables: explicit and uniform key ranges, key
rotation against hot spots, and time-ordered log keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.keys import bucket_of, hex_splits, pad_left, rotate_key
from cellflow.operators.cells import CELL_COLUMNS


def partition_by_splits(cells: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Tag each cell with its key range: ``k`` splits give ranges ``0..k``; a key equal to a
    split goes to the upper range."""
    return cells.withColumn("bucket", bucket_of("row_key", splits))


def write_by_ranges(tagged: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a bucket-tagged table partitioned by bucket and sorted by key within each file.

    Rows are range-partitioned on the cell address (not hashed on the bucket), so a hot range,
    or one very wide row, is written by several tasks instead of one.
    """
    (tagged.repartitionByRange("row_key", "family", "qualifier")
     .sortWithinPartitions("bucket", "row_key", "family", "qualifier")
     .write.mode(mode).partitionBy("bucket").parquet(path))


def partition_uniform(df: DataFrame, low: int, high: int, n: int, key: str = "row_key",
                      digits: int = 10) -> DataFrame:
    """Tag rows with ranges cut by ``n - 1`` even splits written as ``digits``-wide hex."""
    return df.withColumn("bucket", bucket_of(key, hex_splits(low, high, n, digits)))


def rekey(df: DataFrame, key: str = "row_key", rotate: int = 3, width: int | None = None,
          as_hex: bool = False, source_col: str | None = "source_key") -> DataFrame:
    """Re-key so sequential ids spread over ranges: optional zero padding, then the last
    ``rotate`` characters move to the front, then optional upper-case hex."""
    k = F.col(key)
    if width:
        k = pad_left(k, width)
    k = rotate_key(k, rotate)
    if as_hex:
        k = F.hex(F.encode(k, "UTF-8"))
    out = df.withColumn("_new_key", k)
    if source_col:
        out = out.withColumn(source_col, F.col(key))
    return out.withColumn(key, F.col("_new_key")).drop("_new_key")


def time_key(ts: Column, seq: Column, prefix: str = "", sep: str = "|", ms_digits: int = 13,
             seq_digits: int = 19) -> Column:
    """``prefix + zero-padded epoch milliseconds + sep + zero-padded sequence``: text order of
    the key is time order, then sequence order."""
    ms = F.unix_millis(ts.cast("timestamp"))
    return F.concat(F.lit(prefix), pad_left(ms.cast("string"), ms_digits), F.lit(sep),
                    pad_left(seq.cast("string"), seq_digits))


def time_keyed_log(events: DataFrame, ts: str, seq: str, families: Mapping[str, Sequence[str]],
                   prefix: str = "", sep: str = "|") -> DataFrame:
    """A log table keyed by time: one cell per non-null attribute, ``ts`` in epoch ms.

    ``families`` maps family -> attribute columns (qualifier = column name). Rows without a
    time are left out.
    """
    timed = events.where(F.col(ts).isNotNull())
    entries = [F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                        F.col(q).cast("string").alias("value"))
               for fam, qs in families.items() for q in qs]
    return (timed.select(time_key(F.col(ts), F.col(seq), prefix, sep).alias("row_key"),
                         F.unix_millis(F.col(ts).cast("timestamp")).alias("ts"),
                         F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull())
            .select(*CELL_COLUMNS))


def time_range_bounds(start_ms: int, duration_ms: int, prefix: str = "", ms_digits: int = 13) -> tuple[str, str]:
    """Row-key bounds ``[lower, upper)`` of a time span on a time-keyed table."""
    return (prefix + str(start_ms).zfill(ms_digits), prefix + str(start_ms + duration_ms).zfill(ms_digits))


def time_range_scan(cells: DataFrame, start_ms: int, duration_ms: int, prefix: str = "") -> DataFrame:
    """Cells of a time-keyed table whose key time lies in ``[start, start + duration)``."""
    lower, upper = time_range_bounds(start_ms, duration_ms, prefix)
    return cells.where((F.col("row_key") >= lower) & (F.col("row_key") < upper))
