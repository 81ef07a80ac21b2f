"""Similarity join of documents on their word n-grams, by a forest of sorted MinHash prefixes.

Each document gets several MinHash signatures, one for each tree of the forest. Two documents meet in
a tree if their signatures agree on a prefix. Shorter prefixes find more pairs and also more false
ones, so the prefix is shortened only until the trees together reach the wanted recall.

Documents with little in common meet by chance too, the more the larger the corpus. So each node of a tree is
read in order, and its documents are linked only if all their signatures agree often enough. Linked documents
form small candidate groups, within which every pair is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import SPACED, Words, gram_hashes, mix, split_words, text_slices
from cellflow.operators.graph import connected_components
from cellflow.session import read_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
TREES = 16
LONGEST_PREFIX = 12
#: A document joins a leader of its node if they seem at least so similar, and becomes one itself if there is none.
LEADER = 0.6
#: How far an estimate from a signature may be off: three standard deviations.
MARGIN = 0.15
#: A comparison block holds at most about so many documents and words; larger groups take several blocks.
BLOCK_DOCUMENTS = 1000
BLOCK_WORDS = 2_000_000


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix at which a pair of this similarity meets in some tree with this probability."""
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every shingle; a text of fewer words has one shingle of all of them."""
    hashes, whole = gram_hashes(words, n)
    counts = words.counts()
    text = words.text_of()
    short = np.flatnonzero((counts > 0) & (counts < n))
    for i in short:
        at, code = words.first[i], counts[i:i + 1].astype(np.uint64)
        for k in range(at, words.first[i + 1]):
            code = mix(code ^ words.hashes[k:k + 1])
        hashes[at], whole[at] = code[0], True
    return hashes[whole], text[whole]


def _signatures(shingle: int, trees: int, length: int):
    factors = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), SPACED)
            hashes, text = _shingles(words, shingle)
            full = np.flatnonzero(words.counts() > 0)
            starts = np.searchsorted(text, full)
            keys = np.zeros((len(full), trees), np.uint64)
            marks = np.zeros((batch.num_rows, trees * length), np.uint8)
            for i, factor in enumerate(factors if len(full) else ()):
                least = np.minimum.reduceat(hashes * factor, starts)
                keys[:, i // length] = mix(keys[:, i // length] + least)
                marks[full, i] = mix(least) & np.uint64(255)
            ends = np.zeros(batch.num_rows + 1, np.int32)
            ends[full + 1] = trees
            prefixes = pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), keys.ravel().view(np.int64))
            marks = pa.array([row.tobytes() for row in marks], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), pa.array(words.counts(), pa.int64()), prefixes, marks],
                ["id", "copy", "words", "prefixes", "marks"])
    return sign


def _link_alike(similarity: float):
    """Link each document of a node to a leader that it resembles, and leaders to each other if one of theirs is near.

    Two documents as similar as wanted always end up linked: if one is close to a leader, the other one can't be far
    from it, as their distances add up at most. A node keeps one leader for each kind of text that it holds.
    """
    least = LEADER - (1 - similarity) - MARGIN

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, leaders = None, []
        for batch in batches:
            links = []
            trees, keys, ids = (batch.column(c).to_numpy(False) for c in ("tree", "prefix", "id"))
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(len(ids), -1)
            starts = np.flatnonzero(np.append(True, (trees[1:] != trees[:-1]) | (keys[1:] != keys[:-1]))) if len(ids) else []
            for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
                if (trees[start], keys[start]) != node:
                    node, leaders = (trees[start], keys[start]), []
                own, led, near = marks[start:end], np.full(end - start, -1), []
                while len(near) < len(leaders) or (led < 0).any():
                    if len(near) == len(leaders):
                        first = int(np.argmax(led < 0))
                        leaders.append((ids[start + first], own[first]))
                    alike = (own == leaders[len(near)][1]).mean(1)
                    led[(led < 0) & (alike >= LEADER)] = len(near)
                    near.append(alike >= least)
                names = np.array([leader for leader, _ in leaders])
                links.append((names[led], ids[start:end]))
                other, row = np.nonzero(near)
                met = np.unique(np.stack([led[row], other]), axis=1)
                links.append((names[met[0]], names[met[1]]))
            src, dst = (np.concatenate(x) for x in zip(*links, strict=True)) if links else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(src[src != dst]), pa.array(dst[src != dst])], ["src", "dst"])
    return link


def _compare(shingle: int, similarity: float):
    """Compare the documents of one block, or those of one block with those of another."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        size, n = np.zeros(len(ids)), len(ids)
        hashes, text = _shingles(split_words(table.column("text").chunk(0), SPACED), shingle)
        order = np.lexsort((text, hashes))
        hashes, text = hashes[order], text[order]
        distinct = np.ones(len(hashes), bool)
        distinct[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[distinct], text[distinct]
        np.add.at(size, text, 1)
        column = np.cumsum(np.append(0, hashes[1:] != hashes[:-1])) if len(hashes) else hashes
        common = np.zeros((n, n))
        width = 4096
        edges = np.searchsorted(column, np.arange(0, (int(column[-1]) if len(column) else 0) + 1 + width, width))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            has = np.zeros((n, width), np.float32)
            has[text[a:b], column[a:b] % width] = 1
            common += has @ has.T
        linked = common >= similarity * (size[:, None] + size[None] - common) - 1e-9
        np.fill_diagonal(linked, False)
        # Either block may be empty, so the pair of blocks tells whether links within one count here.
        if table.column("low")[0] != table.column("high")[0]:
            linked &= block[:, None] != block[None]
        label, before = ids.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None], np.iinfo(np.int64).max).min(1))
        return pa.table({"id": ids, "near": label, "links": linked @ copies})
    return compare


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY,
                      shingle: int = SHINGLE_WORDS, recall: float = RECALL) -> DataFrame:
    """Group documents whose sets of ``shingle``-word sequences have at least this Jaccard similarity.

    Takes ``doc_id`` (a distinct integer) and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id``, ``class_id``, the smallest id of all documents that it is linked to directly
    or through others, and ``n_links``, the number of documents similar to it. Equal texts are linked;
    null counts as the empty text. A text shorter than a shingle is one shingle of all its words. Each
    link is found with a probability of ``recall`` or more, and none below the similarity is reported.
    A document without an id is linked to equal texts only; its ``class_id`` is null if none has an id.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    length = prefix_length(similarity, recall)
    signed = stored(docs.withColumn("copy", F.md5("text")).mapInArrow(
        _signatures(shingle, TREES, length), "id long, copy string, words long, prefixes array<long>, marks binary"), "signatures")

    # Copies are compared once, through the one with the smallest id.
    first = signed.groupBy("copy").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    unique = signed.drop("marks").join(first.select("id", "copies"), "id")
    meetings = unique.select("id", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = stored(meetings.groupBy("tree", "prefix").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").select("tree", "prefix"), "prefixes")
    node = ["tree", "prefix"]
    # Marks are large, so only documents that met others fetch theirs.
    met = meetings.join(shared, node).join(signed.select("id", "marks"), "id")
    groups = connected_components(
        met.select(*node, "id", "marks").repartition(*node).sortWithinPartitions(*node, "id")
        .mapInArrow(_link_alike(similarity), "src long, dst long").distinct())

    members = unique.select("id", "copies", "words").join(groups, "id")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("words") / BLOCK_WORDS)).cast("int").alias("blocks"))
    placed = (members.join(blocks, "component")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .select("id", "component", "copies", "block", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
              .select("id", "component", "copies", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    compared = (docs.join(placed, "id").groupBy("component", "low", "high")
                .applyInArrow(_compare(shingle, similarity), "id long, near long, links long"))
    found = stored(compared, "links")
    classes = connected_components(found.select(F.col("id").alias("src"), F.col("near").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (first.join(classes, "id", "left").join(links, "id", "left")
              .select("copy", F.coalesce("component", "id").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select(F.col("id").alias("doc_id"), "copy").join(result, "copy").drop("copy")


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word sequences."""
    return similar_documents(read_table(spark, data_dir, "documents"))
