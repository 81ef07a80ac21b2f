"""A training corpus from raw documents: filtered, deduplicated, free of benchmark text and packed.

Each stage takes the documents that the stage before it kept. Run it with ``run(spark, folder)``, where
the folder holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.benchmark_overlap import benchmark_overlap
from cellflow.llm.ngram_join import similar_documents
from cellflow.llm.packing import pack_documents, vocabulary_file
from cellflow.llm.site_lines import drop_site_boilerplate
from cellflow.llm.toxicity import THRESHOLD, is_held_out, score_toxicity, train_toxicity
from cellflow.session import read_table, scratch_path, stored


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more."""
    model = train_toxicity(spark, docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    score = _unused(docs, "score")
    return score_toxicity(docs, model, score).where(F.col(score) < THRESHOLD).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across a source, and count each text's characters anew."""
    cut = drop_site_boilerplate(docs, count=_unused(docs, "dropped_lines"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, if any has one.

    Rows get keys of their own, so a row given twice or without an id is a document like any other.
    """
    row = _unused(docs, "row")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    classes = similar_documents(keyed.select(F.col(row).alias("doc_id"), "text"))
    first = (keyed.select(F.col(row).alias("row"), "doc_id").join(classes.select(F.col("doc_id").alias("row"), "class_id"), "row")
             .groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")))
    return keyed.join(first.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or all words, of a benchmark item."""
    # The whole row stands for the id, so that each row is judged by its own text.
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return benchmark_overlap(spark, rows, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select("doc_id.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into sequences of 2048 tokens."""
    return pack_documents(spark, docs, vocabulary_file())


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored in the work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
