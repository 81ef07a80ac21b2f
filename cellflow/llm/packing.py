"""Packing of tokenised documents into training sequences of a fixed length.

The documents' tokens are laid end to end and cut every ``length`` tokens. Texts are tokenised once,
into a stored table whose rows know their place within their own task's output. Totals per task, one
number each, then give every task its offset in the whole stream.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellflow.session import read_table, scratch_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Token lists remembered per task, by the piece of text that they encode.
REMEMBERED_PIECES = 400_000

#: Word splits of the byte-level vocabulary, as published with it.
_SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space by the Unicode property, which Python's own class exceeds.
_SPACE = "".join(map(chr, (*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)))
#: No token crosses the edges of these pieces, so each can be encoded alone and remembered.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _encoder(ranks: str):
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers."""
    import numpy as np
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("ranks", pat_str=_SPLITS, mergeable_ranks=table, special_tokens={}).encode_ordinary
    with open(os.path.splitext(ranks)[0] + ".json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"].to_bytes(4, "little") for token in json.load(tokenizer)["added_tokens"]}
    # Where several added tokens start at one place, the longest counts.
    split = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})").split

    class Remembered(dict):
        def __missing__(self, piece: str) -> bytes:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            ids = self[piece] = np.array(encode(piece), "<u4").tobytes()
            return ids

    known = Remembered()

    def encode_text(text: str) -> bytes:
        # Every second part is an added token.
        return b"".join(added[part] if i % 2 else b"".join(map(known.__getitem__, _PIECES.findall(part)))
                        for i, part in enumerate(split(text)))

    return encode_text


def _tokenise(ranks: str, end: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, before = _encoder(ranks), TaskContext.get().partitionId(), 0
        closing = end.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = [encode(text or "") + closing for text in part.column("text").to_pylist()]
                starts = []
                for x in ids:
                    starts.append(before)
                    before += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([task] * len(ids), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "task", "start", "ids"])
    return tokenise


def pack_documents(spark: SparkSession, documents: DataFrame, ranks: str, length: int = SEQUENCE_TOKENS,
                   end: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut the documents' token stream into sequences of ``length`` tokens, one row per piece.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``ranks`` is the file of the byte-level
    vocabulary. The tokenizer's ``.json`` file of the same name lies beside it and lists the added
    tokens, such as ``<|endoftext|>``, which keep their own ids where a text holds them. Each document
    is its text's tokens and then the token ``end``, so a null or empty text still gives that one
    token. Returns ``sequence_id``, ``offset`` (in the sequence), ``doc_id``, ``start`` (in the
    document), ``length``, ``doc_tokens`` and ``ids``, the piece's tokens as little-endian unsigned
    32-bit integers. Only the last sequence may be shorter.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = docs.select("doc_id", F.lit(0).alias("task"), F.lit(0).cast("long").alias("start"),
                         F.lit(b"").alias("ids")).schema
    path = scratch_path(spark, "tokens")
    docs.mapInArrow(_tokenise(ranks, end), schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    # One row per task: its total, summed over the tasks before it.
    totals = stored.groupBy("task").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total"))
    before = totals.select("task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("before"))
    placed = stored.join(F.broadcast(before), "task").select(
        "doc_id", "ids", (F.col("before") + F.col("start")).alias("first"),
        F.expr("octet_length(ids) div 4").cast("long").alias("doc_tokens"))
    pieces = placed.withColumn("sequence_id", F.explode(F.expr(
        f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")))
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    finish = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return pieces.select(
        "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"), "doc_id",
        (begin - F.col("first")).alias("start"), (finish - begin).alias("length"), "doc_tokens",
        F.substring("ids", ((begin - F.col("first")) * 4 + 1).cast("int"), ((finish - begin) * 4).cast("int"))
        .alias("ids"))


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's tokens."""
    packed = pack_documents(spark, read_table(spark, data_dir, "documents"), vocabulary_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
