"""The two text encodings of id lists found in cell values: ``a;b;c`` and ``[a, b, c]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_list(text: Column | str) -> Column:
    """Decode either list form into ``array<string>``.

    One enclosing ``[`` ... ``]`` pair is removed if present, the rest is split at ``;`` and ``,``,
    entries are trimmed of spaces and empty entries dropped. Order and repeats are kept; ``''`` and
    ``'[]'`` give an empty array and null stays null.
    """
    c = _col(text)
    inner = F.when(c.startswith("[") & c.endswith("]") & (F.length(c) >= 2),
                   c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)
    parts = F.split(inner, "[;,]", -1)
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def encode_list(items: Column | str, style: str = "semicolon") -> Column:
    """Render ``array<string>`` as ``a;b`` (``semicolon``) or ``[a, b]`` (``bracket``)."""
    c = _col(items)
    if style == "semicolon":
        return F.array_join(c, ";")
    if style == "bracket":
        return F.concat(F.lit("["), F.array_join(c, ", "), F.lit("]"))
    raise ValueError(f"unknown list style {style!r}")
