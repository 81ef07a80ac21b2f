"""Row-key design helpers: rotation, padding, split points and range buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rotate_key(key: Column | str, n: int = 3) -> Column:
    """Move the last ``n`` characters to the front (``'123456' -> '456123'``).

    A negative ``n`` moves the first ``-n`` characters to the end, undoing the rotation. Keys of
    ``|n|`` characters or fewer are returned unchanged.
    """
    c = _col(key)
    k = abs(n)
    if n >= 0:
        moved = F.concat(F.right(c, F.lit(k)), F.left(c, F.length(c) - k))
    else:
        moved = F.concat(F.substring(c, k + 1, 2**31 - 1), F.left(c, F.lit(k)))
    return F.when(F.length(c) > k, moved).otherwise(c)


def pad_left(text: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width`` without ever truncating longer text."""
    c = _col(text)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def hex_splits(low: int, high: int, n: int, digits: int = 10) -> list[str]:
    """``n - 1`` evenly spaced split points ``low + i * ((high - low) div n)`` as lower-case hex."""
    width = (high - low) // n
    return [format(low + i * width, f"0{digits}x") for i in range(1, n)]


def normalise_splits(splits: Sequence[str]) -> list[str]:
    """Split keys sorted in binary (UTF-8 byte) order and de-duplicated."""
    return sorted(set(splits), key=lambda s: s.encode("utf-8"))


def bucket_of(key: Column | str, splits: Sequence[str]) -> Column:
    """Number of split keys ``<=`` the key: ``k`` splits give buckets ``0..k``.

    A key equal to a split key lands in the upper range. The splits are literals, so the
    expression stays inside generated code and needs no join.
    """
    c = _col(key)
    ordered = normalise_splits(splits)
    if not ordered:
        return F.lit(0)
    expr = F.lit(0)
    for s in ordered:
        expr = expr + F.when(c >= F.lit(s), 1).otherwise(0)
    return expr.cast("int")


def bucket_bounds(splits: Sequence[str], bucket: int) -> tuple[str | None, str | None]:
    """The half-open key interval ``[lower, upper)`` of a bucket (``None`` = unbounded)."""
    ordered = normalise_splits(splits)
    lower = ordered[bucket - 1] if bucket > 0 else None
    upper = ordered[bucket] if bucket < len(ordered) else None
    return lower, upper


def bucket_of_value(key: str, splits: Sequence[str]) -> int:
    """The bucket of one literal key, computed on the driver from the literal splits."""
    kb = key.encode("utf-8")
    return sum(1 for s in normalise_splits(splits) if s.encode("utf-8") <= kb)
