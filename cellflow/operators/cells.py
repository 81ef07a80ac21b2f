"""The cell model: sparse ``(row_key, family, qualifier, value, ts)`` puts of a wide-column table.

A raw cell table may hold several puts per coordinate ``(row_key, family, qualifier)``. The
*current* cell of a coordinate is the put with the greatest ``ts``, on equal ``ts`` the greatest
value in binary order; identical repeated puts collapse. Resolution is one partial + final
aggregation on the coordinate, so a hot coordinate is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.lists import decode_list, encode_list

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "ts"]
COORDINATE = ["row_key", "family", "qualifier"]


def cells_schema(value: str = "string") -> str:
    return f"row_key string, family string, qualifier string, value {value}, ts bigint"


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per coordinate holding its latest put (greatest ts, then greatest value).

    Filters on coordinate columns applied afterwards are pushed below the aggregation, down to
    the scan, by the optimizer.
    """
    latest = F.max(F.struct(F.col("ts"), F.col("value"))).alias("latest")
    return (cells.groupBy(*COORDINATE).agg(latest)
            .select(*COORDINATE, F.col("latest.value").alias("value"), F.col("latest.ts").alias("ts")))


def put_cells(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Batch upsert: per coordinate the greatest ts wins, an update beats a base put on equal ts,
    then the greatest value. Coordinates no update touches keep their base cell."""
    tagged = (base.select(*CELL_COLUMNS, F.lit(0).alias("is_update"))
              .unionByName(updates.select(*CELL_COLUMNS, F.lit(1).alias("is_update"))))
    latest = F.max(F.struct("ts", "is_update", "value")).alias("latest")
    return (tagged.groupBy(*COORDINATE).agg(latest)
            .select(*COORDINATE, F.col("latest.value").alias("value"), F.col("latest.ts").alias("ts")))


def compact_cells(puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """The current cells that no delete hides.

    ``deletes`` has ``(row_key, family, qualifier, ts)``: with a null ``qualifier`` it covers a whole family of the row,
    with a null ``family`` the whole row. It hides every put that it covers up to its own ``ts``, that one included.

    If the latest put of a cell is hidden, so are all earlier ones. So only current cells meet the deletes, of which
    there is one row per row key with the latest ``ts`` of each level.
    """
    latest = F.max(F.when(F.col("deleted") == 0, F.struct("ts", "value"))).alias("latest")
    own = F.max(F.when(F.col("deleted") == 1, F.col("ts"))).alias("own")
    marked = puts.select(*CELL_COLUMNS, F.lit(0).alias("deleted")).unionByName(
        deletes.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
        .select(*COORDINATE, F.lit(None).cast("string").alias("value"), "ts", F.lit(1).alias("deleted")))
    cells = marked.groupBy(*COORDINATE).agg(latest, own).where("latest.ts > coalesce(own, latest.ts - 1)")
    wide = deletes.where(F.col("family").isNull() | F.col("qualifier").isNull()).groupBy("row_key", "family").agg(F.max("ts").alias("ts"))
    rows = wide.groupBy("row_key").agg(
        F.max(F.when(F.col("family").isNull(), F.col("ts"))).alias("row_ts"),
        F.map_from_entries(F.collect_list(F.when(F.col("family").isNotNull(), F.struct("family", "ts")))).alias("family_ts"))
    hidden = F.greatest("row_ts", F.try_element_at("family_ts", F.col("family")))
    return (cells.join(rows, "row_key", "left").where(hidden.isNull() | (F.col("latest.ts") > hidden))
            .select(*COORDINATE, F.col("latest.value").alias("value"), F.col("latest.ts").alias("ts")))


def to_cells(df: DataFrame, key: str, family: str, mapping: Mapping[str, str | Column] | Sequence[str],
             ts: Column | int = 0, list_style: str = "semicolon") -> DataFrame:
    """Entity rows to cells: one cell per non-null attribute under the entity's key.

    ``mapping`` maps qualifier -> column (a list of column names uses each name as qualifier).
    Numbers become decimal text and arrays are encoded in ``list_style``. An empty string is a
    real cell; a null attribute gives none.
    """
    if not isinstance(mapping, Mapping):
        mapping = {name: name for name in mapping}
    fields = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for qualifier, source in mapping.items():
        col = F.col(source) if isinstance(source, str) else source
        dtype = fields.get(source) if isinstance(source, str) else None
        if dtype is not None and dtype.typeName() == "array":
            text = encode_list(col.cast("array<string>"), list_style)
        else:
            text = col.cast("string")
        entries.append(F.struct(F.lit(qualifier).alias("qualifier"), text.alias("value")))
    ts_col = ts if isinstance(ts, Column) else F.lit(ts).cast("bigint")
    return (df.select(F.col(key).cast("string").alias("row_key"), ts_col.alias("ts"),
                      F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value", "ts"))


def to_rows(cells: DataFrame, fields: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """Pivot current cells to one typed row per row key.

    ``fields`` maps output name -> ``(family, qualifier, kind)`` with kind ``string``, ``int``
    (decimal integer text, else null) or ``list`` (either list encoding, decoded). Absent cells
    give null.
    """
    aggs = []
    for name, (family, qualifier, _kind) in fields.items():
        pick = F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value"))
        aggs.append(F.max(pick).alias(name))
    wide = cells.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key")]
    for name, (_f, _q, kind) in fields.items():
        c = F.col(name)
        if kind == "int":
            c = F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))
        elif kind == "list":
            c = decode_list(c)
        out.append(c.alias(name))
    return wide.select(*out)


def export_family(cells: DataFrame, family: str, cumulative: bool = True) -> DataFrame:
    """Table to text lines ``(row_key, text)``, one per cell of ``family`` in qualifier order.

    With ``cumulative`` each line carries the running concatenation of ``qualifier:value`` of its
    row up to and including the cell; otherwise just the cell's own ``qualifier:value``.
    """
    from pyspark.sql import Window

    fam = cells.where(F.col("family") == family)
    piece = F.concat(F.col("qualifier"), F.lit(":"), F.col("value"))
    if not cumulative:
        return fam.select("row_key", piece.alias("text"))
    w = (Window.partitionBy("row_key").orderBy("qualifier")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return fam.select("row_key", F.array_join(F.collect_list(piece).over(w), "").alias("text"))


def changed_cells(cells: DataFrame, since: int) -> DataFrame:
    """``(row_key, family, qualifier, old_value, new_value)`` of cells whose value is not what it was.

    The old state holds the puts with a ``ts`` below ``since``, the new state all puts. A new cell has a
    null ``old_value``; one rewritten with its old value is no change.
    """
    put = F.struct("ts", "value")
    states = cells.groupBy(*COORDINATE).agg(F.max(F.when(F.col("ts") < since, put)).alias("old"), F.max(put).alias("new"))
    return (states.where(F.col("old").isNull() | ~F.col("old.value").eqNullSafe(F.col("new.value")))
            .select(*COORDINATE, F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")))
