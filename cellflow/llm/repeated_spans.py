"""Removal of word sequences that occur more than once in a corpus.

The suffixes of all documents, each cut after ``span`` words, form one large suffix tree. An inner
node at the full depth is a word sequence with two or more occurrences. The tree is never built in
one place: its suffixes are split by a prefix of variable length, which runs from the suffix's first
word to the end of the rarest-hashing short gram among its first ``span`` words. Equal sequences have
equal prefixes, so each subtree can be handled alone, and a prefix that occurs once in the corpus has
no inner node and is left out before its suffixes are written at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import (
    SPACED,
    gram_hashes,
    keyed_rows,
    repeated,
    split_words,
    text_slices,
    window_minima,
)
from cellflow.session import read_table

SPAN_WORDS = 35
PREFIX_GRAM = 8

_OCCURRENCE = "key long, known boolean, id long, at int"


def _rows(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    keys, known = keyed_rows(keys, mix_rows(ids, at))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(known), pa.array(ids), pa.array(at.astype(np.int32))],
        ["key", "known", "id", "at"])


def mix_rows(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for each occurrence, to tell occurrences apart."""
    return ids.astype(np.uint64) * np.uint64(1 << 32) + at.astype(np.uint64)


def _prefix_ends(span: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), SPACED)
            _, chosen, hashes = window_minima(words, gram, span)
            chosen = np.unique(chosen)
            text = words.text_of()[chosen]
            yield _rows(hashes[chosen], batch.column("id").to_numpy(False)[text], chosen - words.first[text])
    return find


def _suffixes(span: int, gram: int):
    """The suffixes whose prefix ends in a gram that occurs more than once, keyed by ``span`` words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(batch.column("grams").is_valid())
            if not batch.num_rows:
                continue
            words = split_words(batch.column("text"), SPACED)
            starts, chosen, _ = window_minima(words, gram, span)
            grams = batch.column("grams")
            shared = np.zeros(len(words.hashes) + 1, bool)
            lengths = grams.value_lengths().to_numpy(False)
            at = grams.flatten().to_numpy(False) + np.repeat(words.first[:-1], lengths)
            shared[at[at < np.repeat(words.first[1:], lengths)]] = True
            starts = starts[shared[chosen]]
            text = words.text_of()[starts]
            yield _rows(gram_hashes(words, span)[0][starts], batch.column("id").to_numpy(False)[text],
                        starts - words.first[text])
    return find


def _cut(span: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            kept, total, removed = [], [], []
            for text, starts in zip(batch.column("text").cast(pa.binary()), batch.column("starts"), strict=True):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if starts.is_valid:
                    starts = starts.values.to_numpy(False)
                    starts = starts[starts + span <= len(words)]
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + span, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return cut


def remove_repeated_spans(documents: DataFrame, span: int = SPAN_WORDS, gram: int = PREFIX_GRAM) -> DataFrame:
    """Remove every word that lies in a ``span``-word sequence starting anywhere else as well.

    Takes ``doc_id`` (a distinct integer) and ``text``; other columns are ignored. Words are runs of
    anything but ASCII white space. All occurrences of a repeated sequence go, the first one too, and
    all are judged on the texts as given. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by single spaces. A null text counts as empty and a text
    shorter than ``span`` words is kept whole. Documents without an id are judged like others, and so is a
    row that is given twice. If different texts share an id, each also loses the words at the places of
    the others' repeated sequences.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    docs = documents.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.xxhash64(text)).alias("id"), text.alias("text"))
    prefixes = repeated(docs.mapInArrow(_prefix_ends(span, gram), _OCCURRENCE), ["id", "at"])
    shared = prefixes.groupBy("id").agg(F.collect_list("at").alias("grams"))
    # Both joins take all documents by id, so Spark shuffles the texts once and uses them twice.
    suffixes = docs.join(shared, "id", "left").mapInArrow(_suffixes(span, gram), _OCCURRENCE)
    starts = repeated(suffixes, ["id", "at"]).groupBy("id").agg(F.collect_list("at").alias("starts"))
    return docs.join(starts, "id", "left").mapInArrow(
        _cut(span), "doc_id long, n_words long, n_removed long, kept_text string")


def run_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated 35-word sequences.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept text.
    """
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
