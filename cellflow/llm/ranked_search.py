"""Ranked search: the documents that match each item best, found exactly by a dual-tree search.

A document's score for an item sums a contribution for each term of the item, which grows with the term's
rarity and its share of the document. Both sides form hierarchies. A node of the item tree holds, for each
term, the most occurrences that any item below it has; a node of the document tree, the largest contribution
of any document below it. Their product bounds the scores of all pairs below the two nodes. If the bound is
less than the weakest of the items' k-th best scores so far, the whole batch of pairs is left out, and
nothing is lost.

Documents are read as text once per block of items and reduced to the terms of these items. Each task then
searches its own documents and returns the best ``k`` for each item, and Spark merges the tasks' answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import ALPHANUMERIC, split_words, text_slices
from cellflow.operators.ordering import top_k_per_group
from cellflow.session import read_table, stored

#: Items searched for at a time, and their distinct terms unless one item alone has more.
BLOCK_ITEMS = 256
BLOCK_TERMS = 8192
#: Documents in one hierarchy, and in each of its leaves.
BATCH = 2048
LEAF = 32

VECTORS = "doc_id long, length long, terms array<int>, counts array<int>"


@dataclass(frozen=True)
class Items:
    """Items of one block: their terms' hashes in order, and per item which terms it has how often."""

    terms: np.ndarray
    counts: list[tuple[np.ndarray, np.ndarray]]

    def tree(self, kind: type) -> np.ndarray:
        """Coordinate maxima of a binary tree: node ``i`` has children ``2i`` and ``2i + 1``, the items come last."""
        leaves = 1 << (len(self.counts) - 1).bit_length()
        nodes = np.zeros((2 * leaves, len(self.terms)), kind)
        for i, (terms, counts) in enumerate(self.counts):
            nodes[leaves + i, terms] = counts
        return _maxima(nodes)


def _maxima(nodes: np.ndarray) -> np.ndarray:
    for i in range(len(nodes) // 2 - 1, 0, -1):
        np.maximum(nodes[2 * i], nodes[2 * i + 1], out=nodes[i])
    return nodes


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[Row], Items]]:
    """Items in blocks of bounded size; only one block is held at a time."""
    rows, hashes, seen = [], [], set()
    for row in items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).toLocalIterator():
        words = split_words(pa.array([row.text]), ALPHANUMERIC).hashes
        new = seen | set(words.tolist())
        if rows and (len(rows) == BLOCK_ITEMS or len(new) > BLOCK_TERMS):
            yield rows, _items(hashes)
            rows, hashes, new = [], [], set(words.tolist())
        rows, hashes, seen = [*rows, row], [*hashes, words], new
    if rows:
        yield rows, _items(hashes)


def _items(hashes: list[np.ndarray]) -> Items:
    terms = np.unique(np.concatenate(hashes))
    return Items(terms, [np.unique(np.searchsorted(terms, h), return_counts=True) for h in hashes])


def _term_vectors(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which of the items' terms it has how often."""
    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
            known = terms[at] == words.hashes if len(terms) else np.zeros(len(at), bool)
            pairs, counts = np.unique(words.text_of()[known] * max(len(terms), 1) + at[known], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * max(len(terms), 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32)))
                     for x in (pairs % max(len(terms), 1), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts()), *lists],
                                             ["doc_id", "length", "terms", "counts"])

    return documents.mapInArrow(reduce_texts, VECTORS)


def _holders(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(False), minlength=n_terms)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "held"])

    out = np.zeros(n_terms, np.int64)
    for row in vectors.select("terms").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held")).collect():
        out[row[0]] = row[1]                          # one row per term of the block
    return out


class _Search:
    """The best documents so far for each item of a block."""

    def __init__(self, items: Items, kind: type, k: int):
        self.items, self.first, self.k = items.tree(kind), 1 << (len(items.counts) - 1).bit_length(), k
        self.scores = np.zeros((self.first, k), np.int64)
        self.ids = np.zeros((self.first, k), np.int64)
        self.weakest = np.zeros(2 * self.first, np.int64)

    def add(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, gains: np.ndarray) -> None:
        """Search a batch of documents, given as their terms and what each contributes."""
        sizes = np.diff(ends)
        # Documents with the same most telling term go into the same leaves, which makes their bounds tight.
        doc = np.repeat(np.arange(len(ids)), sizes)
        best = np.lexsort((gains, doc))[ends[1:][sizes > 0] - 1]
        topic = np.full(len(ids), -1)
        topic[doc[best]] = terms[best]
        place = np.empty(len(ids), np.int64)
        place[np.lexsort((ids, topic))] = np.arange(len(ids))
        order = np.argsort(place[doc], kind="stable")
        doc, terms, gains, ids = place[doc][order], terms[order], gains[order], ids[np.argsort(place)]
        first = 1 << ((len(ids) - 1) // LEAF).bit_length()
        nodes = np.zeros((2 * first, self.items.shape[1]), self.items.dtype)
        np.maximum.at(nodes, (first + doc // LEAF, terms), gains)
        _maxima(nodes)
        pairs = [(1, np.array([1]))]
        while pairs:
            node, items = pairs.pop()
            bound = self.items[items] @ nodes[node]
            items = items[(bound > 0) & (bound >= self.weakest[items])]
            inner = items < self.first
            if not len(items):
                continue
            below = np.concatenate([items[~inner], 2 * items[inner], 2 * items[inner] + 1])
            if node < first:
                pairs += [(2 * node, below), (2 * node + 1, below)]
            elif inner.any():
                pairs.append((node, below))
            else:
                low = (node - first) * LEAF
                part = slice(*np.searchsorted(doc, [low, low + LEAF]))
                texts = np.zeros((len(ids[low:low + LEAF]), self.items.shape[1]), self.items.dtype)
                texts[doc[part] - low, terms[part]] = gains[part]
                self._keep(items - self.first, (self.items[items] @ texts.T).astype(np.int64), ids[low:low + LEAF])

    def _keep(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[items], scores], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[items], self.ids[items] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.weakest[self.first + items] = self.scores[items, -1]
        at = self.first
        while at > 1:
            self.weakest[at // 2:at] = self.weakest[at:2 * at].reshape(-1, 2).min(1)
            at //= 2


def _search_block(vectors: DataFrame, items: Items, k: int) -> DataFrame:
    n_docs, n_terms = (int(x or 0) for x in vectors.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                        for df in _holders(vectors, len(items.terms))], np.int64)
    # Doubles hold these sums exactly and multiply fast; only an item of huge length needs integers.
    most = max(int(counts.sum()) for _, counts in items.counts) * int(weights.max(initial=0)) * 10**6
    kind = np.float64 if most < 2**53 else np.int64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Search(items, kind, k)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                lists = batch.column("terms")
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(False))])
                terms, tf = (batch.column(c).flatten().to_numpy(False).astype(np.int64) for c in ("terms", "counts"))
                spread = 75 + 25 * batch.column("length").to_numpy(False) * n_docs // max(n_terms, 1)
                gains = weights[terms] * (10**9 * tf // (1000 * tf + 12 * np.repeat(spread, np.diff(ends))))
                found.add(batch.column("doc_id").to_numpy(False), ends, terms, gains)
        item, rank = np.nonzero(found.scores)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(found.ids[item, rank]), pa.array(found.scores[item, rank])],
                                         ["item", "doc_id", "score"])

    each = vectors.mapInArrow(search, "item long, doc_id long, score long")
    return top_k_per_group(each, ["item"], [F.col("score").desc(), F.col("doc_id")], k)


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest scores above 0 for each item.

    Needs ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of items. Terms are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z as a-z; repeated terms of an item count each time, and a
    null text has none. Equal scores rank by smaller ``doc_id``. Each row is a document or an item of its own,
    even if its id repeats; documents without an id take no part.
    """
    spark = documents.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    docs = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    answers = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for rows, block in _item_blocks(items):
        vectors = stored(_term_vectors(docs, block.terms), "term-vectors")
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {kind}")
        answers.append(_search_block(vectors, block, k).join(F.broadcast(names), "item")
                       .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, answers[1:] or answers)


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
