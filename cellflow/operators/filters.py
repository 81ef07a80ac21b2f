"""Cell predicates and row selections.

Predicates are plain boolean ``Column``s over the cell columns, so they compose with ``&``/``|``
(``filter_all`` / ``filter_any``) and are pushed to the Parquet scan when they touch only
coordinate columns. Comparisons are binary (byte order, Spark's default string order); the
substring comparator ignores case; the regex comparator is an unanchored search in which ``.``
also matches line breaks.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    "=": operator.eq, "==": operator.eq, "!=": operator.ne, "<>": operator.ne,
    "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
}


def compare(column: str, op: str, constant: str) -> Column:
    """``column op constant`` in binary string order."""
    try:
        fn = _OPS[op]
    except KeyError:
        raise ValueError(f"unknown comparison {op!r}") from None
    return fn(F.col(column), F.lit(constant))


def contains_ci(column: str, text: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(F.col(column)).contains(text.lower())


def regex_search(column: str, pattern: str) -> Column:
    """Unanchored regular-expression search; ``.`` matches line breaks too."""
    return F.col(column).rlike("(?s)" + pattern)


def row_key_compare(op: str, key: str) -> Column:
    return compare("row_key", op, key)


def row_key_regex(pattern: str) -> Column:
    return regex_search("row_key", pattern)


def row_key_contains(text: str) -> Column:
    return contains_ci("row_key", text)


def family_filter(op: str, constant: str) -> Column:
    return compare("family", op, constant)


def qualifier_filter(op: str, constant: str) -> Column:
    return compare("qualifier", op, constant)


def qualifier_contains(text: str) -> Column:
    return contains_ci("qualifier", text)


def value_filter(op: str, constant: str) -> Column:
    return compare("value", op, constant)


def value_contains(text: str) -> Column:
    return contains_ci("value", text)


def filter_all(*predicates: Column) -> Column:
    """Cells passing every predicate."""
    return reduce(lambda a, b: a & b, predicates)


def filter_any(*predicates: Column) -> Column:
    """Cells passing at least one predicate."""
    return reduce(lambda a, b: a | b, predicates)


def select_columns(cells: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep whole families (``'fam'``) or single columns (``'fam:qual'``), matched exactly."""
    preds = []
    for spec in columns:
        if ":" in spec:
            fam, qual = spec.split(":", 1)
            preds.append((F.col("family") == fam) & (F.col("qualifier") == qual))
        else:
            preds.append(F.col("family") == spec)
    return cells.where(filter_any(*preds)) if preds else cells.limit(0)


def get_rows(cells: DataFrame, keys: Sequence[str] | DataFrame) -> DataFrame:
    """All cells of the given row keys; unknown keys give nothing.

    A literal list becomes an ``IN`` predicate pushed to the scan; a DataFrame of keys is a
    left-semi join, which never multiplies cells when keys repeat.
    """
    if isinstance(keys, DataFrame):
        return cells.join(keys.select(F.col(keys.columns[0]).alias("row_key")), "row_key", "left_semi")
    return cells.where(F.col("row_key").isin(list(keys)))


def range_scan(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` (either bound may be open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def column_value_filter(cells: DataFrame, family: str, qualifier: str, op: str, constant: str,
                        keep_missing: bool = True) -> DataFrame:
    """Whole rows whose ``family:qualifier`` cell passes ``value op constant``.

    Rows lacking the column pass when ``keep_missing`` (the classic single-column-value filter
    default). Implemented as an anti join against the distinct failing row keys (or a semi join
    with the passing keys), so wide rows are never gathered into one group.
    """
    column = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if keep_missing:
        failing = column.where(~compare("value", op, constant)).select("row_key").distinct()
        return cells.join(failing, "row_key", "left_anti")
    passing = column.where(compare("value", op, constant)).select("row_key").distinct()
    return cells.join(passing, "row_key", "left_semi")


def rows_by_value(cells: DataFrame, text: str, column: tuple[str, str] | None = None) -> DataFrame:
    """Whole rows having any cell (optionally of one ``(family, qualifier)``) whose value
    contains ``text`` ignoring case."""
    hits = cells.where(value_contains(text))
    if column is not None:
        hits = hits.where((F.col("family") == column[0]) & (F.col("qualifier") == column[1]))
    return cells.join(hits.select("row_key").distinct(), "row_key", "left_semi")
