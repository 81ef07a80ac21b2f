"""Detection of benchmark passages in training documents by winnowed fingerprints.

Documents and benchmark items are both reduced to the smallest short-gram hash of each window of
``span`` words. A shared window has the same smallest gram on both sides, so joining the two sets of
fingerprints misses none. A short gram may be common, so each fingerprint carries the hash of its whole window, and
only equal windows meet. What they cover in a document are the exact words that it shares with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import ALPHANUMERIC, gram_hashes, split_words, text_slices, window_minima
from cellflow.session import read_table

SPAN_WORDS = 10
GRAM_WORDS = 5
#: Size, a power of two, of the table of bits that tells tasks which fingerprints cannot be in the benchmark.
FILTER_BITS = 1 << 22


def _fingerprints(span: int, gram: int, lengths: list[int], of_items: bool, wanted):
    """The winnowed gram of each window with the window's hash; items shorter than a window are one of just their length."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted.value, np.uint8), bitorder="little")
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            at, chosen, hashes = window_minima(words, gram, span)
            found = [(hashes[chosen], gram_hashes(words, span)[0][at], at)]
            for n in lengths:
                hashes, whole = gram_hashes(words, n)
                if of_items:
                    whole &= np.repeat(words.counts() == n, words.counts())
                at = np.flatnonzero(whole)
                found.append((hashes[at] ^ np.uint64(n), hashes[at], at))
            grams, windows, at = (np.concatenate(x) for x in zip(*found, strict=True))
            if bits is not None:
                kept = (bits[grams % np.uint64(FILTER_BITS)] & bits[windows % np.uint64(FILTER_BITS)]) == 1
                grams, windows, at = grams[kept], windows[kept], at[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(windows.view(np.int64)), batch.column("id").take(pa.array(words.text_of()[at]))],
                ["gram", "window", "id"])
    return find


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        counts = split_words(batch.column("text"), ALPHANUMERIC).counts()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int32())], ["item", "text", "n"])


def _extend(span: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            hit, names = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            grams: dict[int, np.ndarray] = {}
            for i in np.flatnonzero(batch.column("items").is_valid().to_numpy(False)):
                start, end = words.first[i], words.first[i + 1]
                covered = np.zeros(end - start + 1, np.int64)
                for item in batch.column("items")[int(i)].as_py():
                    n = min(span, item["id"]["n"])
                    if n not in grams:
                        grams[n] = gram_hashes(words, n)[0]
                    windows = np.array(item["windows"], np.int64).view(np.uint64)
                    at = np.flatnonzero(np.isin(grams[n][start:max(start, end - n + 1)], windows))
                    if len(at):
                        covered[at] += 1
                        covered[at + n] -= 1
                        names[i].append(item["id"]["item"])
                hit[i] = np.count_nonzero(np.cumsum(covered[:-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array(hit),
                 pa.array([sorted(set(x)) for x in names], pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"])
    return extend


def benchmark_overlap(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS,
                      gram: int = GRAM_WORDS) -> DataFrame:
    """Find every passage of ``span`` or more words that documents share with benchmark items.

    Takes ``documents (doc_id, text)`` and ``benchmark (item_id, text)``; other columns are ignored.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z. An item shorter
    than ``span`` words is looked for as a whole. Returns one row for each document, also for those
    without an id or with a repeated one: ``doc_id``, ``n_words``, ``n_hit`` (its words inside shared
    passages) and ``items``, the sorted ids of the items it shares them with, as text. Null texts have
    no words; a null item id counts as the empty text.
    """
    # Candidates find their document by this hash, which exists without an id too. Documents that share
    # it share their candidates, and each is then compared by its own words.
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("id", key)
    items = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                              F.col("text").cast("string").alias("text")).where("text is not null").distinct()
             .mapInArrow(_word_counts, "item string, text string, n int").select(F.struct("item", "n").alias("id"), "text"))
    lengths = [row.n for row in items.select("id.n").where(F.col("n").between(1, span - 1)).distinct().collect()]
    marked = "gram long, window long, id "
    wanted = items.mapInArrow(_fingerprints(span, gram, lengths, True, None), marked + "struct<item:string,n:int>").distinct()

    marks = (wanted.select(F.explode(F.array("gram", "window")).alias("key"))
             .select((F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))).cast("int").alias("place"))
             .groupBy(F.expr("place div 32").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, place % 32))").alias("bits")).collect())
    table = np.zeros(FILTER_BITS // 32, "<u4")
    for mark in marks:
        table[mark.word] = mark.bits
    filter_bits = spark.sparkContext.broadcast(table.tobytes())

    found = docs.select("id", "text").mapInArrow(_fingerprints(span, gram, lengths, False, filter_bits), marked + "long")
    shared = found.distinct().join(wanted.withColumnRenamed("id", "item"), ["gram", "window"])
    candidates = (shared.groupBy("id", "item").agg(F.collect_set("window").alias("windows"))
                  .groupBy("id").agg(F.collect_list(F.struct(F.col("item").alias("id"), "windows")).alias("items")))
    result = docs.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                         F.array(F.lit("")).alias("items")).schema
    return docs.join(candidates, "id", "left").mapInArrow(_extend(span), result)


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items.

    ``items_sha256`` is the digest of the item ids joined by commas.
    """
    overlap = benchmark_overlap(spark, read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "benchmark"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
