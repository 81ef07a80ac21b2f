"""Word hashing over Arrow text batches, and detection of keys that occur more than once.

Texts arrive in tasks as Arrow arrays, whose bytes lie in one buffer. Splitting them into words and
hashing words and word n-grams are then a few numpy passes over that buffer, without a Python object
for each word. Hashes depend on the bytes alone, so every task of every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes worked on at a time; numpy's temporary arrays take some forty times as much.
SLICE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Alphabet:
    """Which bytes of UTF-8 text belong to words, and the byte each one counts as."""

    is_word: np.ndarray
    folded: np.ndarray


def _alphabet(separators: bytes, fold_case: bool) -> Alphabet:
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    folded = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        folded[65:91] = folded[97:123]
    return Alphabet(is_word, folded)


#: Words are runs of anything but ASCII white space, taken unchanged.
SPACED = _alphabet(b" \t\n\v\f\r", fold_case=False)
#: Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.
ALPHANUMERIC = _alphabet(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


@dataclass
class Words:
    """The words of several texts, one after another."""

    hashes: np.ndarray   # uint64 per word
    first: np.ndarray    # per text: index of its first word; one more entry closes the last text
    data: np.ndarray     # bytes of all texts
    starts: np.ndarray   # per word: where it starts in them

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Per word: the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice take ``SLICE_BYTES``, or one text if it is longer."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False))
        at = 0
        while at < batch.num_rows:
            limit = (size[at - 1] if at else 0) + SLICE_BYTES
            end = max(at + 1, int(np.searchsorted(size, limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Split and hash the words of each text; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        none = np.zeros(0, np.int64)
        return Words(none.view(np.uint64), np.zeros(len(texts) + 1, np.int64), none.view(np.uint8), none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = alphabet.is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    starts = np.flatnonzero(starts)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, data, starts)
    values = alphabet.folded[data[inside]]
    packed = np.cumsum(inside)[starts] - 1          # where each word starts among the word bytes
    lengths = np.diff(np.append(packed, len(values)))
    place = np.arange(len(values)) - np.repeat(packed, lengths)
    powers = np.full(int(lengths.max()), _ODD, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    return Words(mix(np.add.reduceat(values * powers[place], packed)), first, data, starts)


def gram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n words from each word on, and whether its text has that many left."""
    total = len(words.hashes)
    whole = np.arange(total) + n <= np.repeat(words.first[1:], words.counts())
    if total < n:
        return np.zeros(total, np.uint64), whole
    rolled = np.zeros(total - n + 1, np.uint64)
    for i in range(n):
        rolled = rolled * _ODD + words.hashes[i:i + len(rolled)]
    return np.concatenate([mix(rolled), np.zeros(n - 1, np.uint64)]), whole


def window_minima(words: Words, gram: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowing: for each window of ``span`` words, the start of its smallest ``gram``-word hash.

    Returns the windows' starts, the chosen starts (the rightmost of equal hashes), and all gram
    hashes. The choice depends on the window's words alone, so equal windows choose the same gram.
    """
    hashes, _ = gram_hashes(words, gram)
    at = np.flatnonzero(np.arange(len(hashes)) + span <= np.repeat(words.first[1:], words.counts()))
    least, chosen = hashes[at], at.copy()
    for i in range(1, span - gram + 1):
        other = hashes[at + i]
        lower = other <= least
        least = np.where(lower, other, least)
        chosen = np.where(lower, at + i, chosen)
    return at, chosen, hashes


def keyed_rows(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prepare keys for ``repeated``: the keys to shuffle by, and which rows are known to repeat.

    Of the rows that share a key here, one keeps it and stands for the others, which get keys of
    their own. However frequent a key is, a batch then sends one row to the task that gathers it.
    """
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, known = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    known[order[1:]] = same
    known[order[:-1]] |= same
    return np.where(later, mix(keys ^ mix(rows.astype(np.uint64) + _ODD)), keys).view(np.int64), known


def repeated(rows: DataFrame, kept: list[str]) -> DataFrame:
    """Columns ``kept`` of the rows whose ``key`` occurs on another row, or that are ``known`` to repeat."""
    schema = rows.select(*kept).schema

    def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None                                  # the last row so far: its successor decides
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            if not table.num_rows:
                continue
            batch = table.to_batches()[0]
            keys = batch.column("key").to_numpy(False)
            known = batch.column("known").to_numpy(False).copy()
            same = keys[1:] == keys[:-1]
            known[1:] |= same
            known[:-1] |= same
            batch = batch.set_column(batch.schema.get_field_index("known"), "known", pa.array(known))
            held = batch.slice(batch.num_rows - 1)
            yield batch.slice(0, batch.num_rows - 1).filter(pa.array(known[:-1])).select(kept)
        if held is not None:
            yield held.filter(held.column("known")).select(kept)

    by_key = rows.repartition(F.col("key")).sortWithinPartitions("key")
    return by_key.mapInArrow(adjacent, schema)
