"""Tokenising, splitting and strict number parsing on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace set of a classic string tokenizer: space, tab, line feed, carriage return, form feed.
# Vertical tab and Unicode spaces are *not* separators, so ``\s`` must not be used.
WHITESPACE = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
WS_CLASS = r"[ \t\n\r\f]"

# ``\z`` is the very end; ``$`` would also match before a final line break.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order, case and punctuation kept."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def java_split(line: Column | str, sep: str = " ") -> Column:
    """Split at every occurrence of a literal separator, dropping trailing empty fields.

    ``'a  b '`` gives ``['a', '', 'b']``; a line made only of separators gives ``[]``; the empty line
    gives ``['']``.
    """
    c = _col(line)
    esc = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    stripped = F.regexp_replace(c, rf"({esc})+\z", "")
    # A line made only of separators strips to '' but has no field at all.
    return F.when((F.length(stripped) == 0) & (F.length(c) > 0), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, esc, -1))


def strict_bigint(text: Column | str, what: str = "value") -> Column:
    """A decimal integer with optional sign as a 64-bit integer; anything else fails the job."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        c.rlike(INT_PATTERN), c.cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit(f"not a decimal integer {what}: "), c)).cast("bigint"))


def try_int(text: Column | str, bits: int = 32) -> Column:
    """The text as an integer when it is a decimal integer with optional sign that fits, else null."""
    c = _col(text)
    as_long = c.try_cast("bigint")
    ok = c.rlike(INT_PATTERN) & as_long.isNotNull()
    if bits == 32:
        ok = ok & as_long.between(-(2**31), 2**31 - 1)
        return F.when(ok, as_long.cast("int"))
    return F.when(ok, as_long)


def strict_int32(text: Column | str) -> Column:
    return try_int(text, 32)


def base_name(path: Column | str) -> Column:
    """The last path component of a file path or URI."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
