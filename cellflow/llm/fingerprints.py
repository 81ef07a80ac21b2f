"""Document fingerprints that estimate how much two texts share, whatever their lengths.

A fingerprint keeps every shingle hash below a fixed share of the hash range. Its size follows the
text, so a short text can be found inside a very long one, and the fingerprint of joined texts is the
union of theirs. Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 0.25


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _limit(share: float) -> Column:
    return F.lit(int(-(2 ** 63) + share * 2 ** 64))


def _kept(hashes: Column, share: float) -> Column:
    """The hashes below ``share`` of the range; if there are none, the smallest."""
    limit = _limit(share)
    return _let(hashes, lambda h: _let(F.filter(h, lambda x: x < limit), lambda low: F.when(
        (F.size(low) > 0) | (F.size(h) == 0), F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(h)))))


def fingerprint(text: Column, share: float = KEPT_SHARE, shingle: int = SHINGLE_WORDS) -> Column:
    """Sorted array of the kept hashes of a text's ``shingle``-word sequences.

    Words are separated by white space. A text of fewer words has one shingle of all its words, and a
    text without words, or null, has an empty fingerprint. No other fingerprint is empty, as the
    smallest hash stays where none lies below the limit.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    shingles = _let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, F.lit(shingle))))))
    return _kept(shingles, share)


def merge(one: Column, other: Column, share: float = KEPT_SHARE) -> Column:
    """The fingerprint of two texts together, apart from shingles that cross from one to the other."""
    return _kept(F.array_union(one, other), share)


def resemblance(one: Column, other: Column) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    common = F.size(F.array_intersect(one, other))
    return _let(common, lambda n: F.when(F.size(one) + F.size(other) == 0, F.lit(1.0)).otherwise(
        n / (F.size(one) + F.size(other) - n)))


def containment(part: Column, whole: Column, share: float = KEPT_SHARE) -> Column:
    """Estimated share of the first text's shingles that the second one has too.

    It is 1 if the first text has none, and null if none of its hashes lies below ``share`` of the range: such a short
    text keeps one hash to tell it from others, which a longer text with the same words doesn't keep.
    """
    low = F.filter(part, lambda h: h < _limit(share))
    return F.when(F.size(part) == 0, F.lit(1.0)).when(
        F.size(low) > 0, F.size(F.array_intersect(low, whole)) / F.size(low))


def as_text(hashes: Column) -> Column:
    """A fingerprint as one string of hexadecimal hashes."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")
