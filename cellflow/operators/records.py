"""Parsing of positional text records: ``name score`` lines, number lines and call lines.

Each parser returns accepted typed rows; the matching ``*_rejected`` helper returns the lines
that do not parse, so a job can quarantine them and report their count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.text import INT_PATTERN, java_split, tokens, try_int


def _score_ok(field: Column) -> Column:
    return try_int(field, 32).isNotNull()


def score_record_flags(lines: DataFrame) -> DataFrame:
    """Lines with their fields and whether they are ``name score`` records."""
    f = lines.withColumn("_f", tokens("line"))
    ok = (F.size("_f") >= 2) & _score_ok(F.get(F.col("_f"), 1))
    return f.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def parse_scores(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(file, name, score int)`` from lines whose second field is a 32-bit integer, and the
    rejected lines unchanged."""
    f = score_record_flags(lines)
    good = f.where("_ok").select("file", F.get(F.col("_f"), 0).alias("name"),
                                 try_int(F.get(F.col("_f"), 1), 32).alias("score"))
    bad = f.where(~F.col("_ok")).select("file", "line")
    return good, bad


def parse_score_pairs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(name, score int)`` pairs from lines holding consecutive name-score pairs.

    A line with an odd field count or a non-integer in a score place is rejected whole; an empty
    line holds no pair and is not rejected.
    """
    f = lines.withColumn("_f", tokens("line"))
    n = F.size("_f")
    scores_ok = F.forall(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)), F.lit(2)),
        lambda i: F.when(i < n, F.get(F.col("_f"), i).rlike(INT_PATTERN)
                         & F.get(F.col("_f"), i).try_cast("bigint").between(-(2**31), 2**31 - 1))
        .otherwise(F.lit(True)))
    ok = (n % 2 == 0) & F.coalesce(scores_ok, F.lit(False))
    f = f.withColumn("_ok", ok)
    pairs = (f.where("_ok").where(n > 0)
             .select(F.explode(F.sequence(F.lit(0), n - 2, F.lit(2))).alias("_i"), "_f")
             .select(F.get(F.col("_f"), F.col("_i")).alias("name"),
                     F.get(F.col("_f"), F.col("_i") + 1).cast("int").alias("score")))
    bad = f.where(~F.col("_ok")).select("file", "line")
    return pairs, bad


def parse_numbers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``value bigint`` from lines that are a signed decimal integer after trimming spaces."""
    t = lines.withColumn("_t", F.trim(F.col("line")))
    v = F.when(t["_t"].rlike(INT_PATTERN), t["_t"].try_cast("bigint"))
    t = t.withColumn("_v", v)
    return (t.where(F.col("_v").isNotNull()).select(F.col("_v").alias("value")),
            t.where(F.col("_v").isNull()).select("file", "line"))


def parse_calls(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(caller, callee, line)`` from lines split at single spaces (trailing empties dropped);
    lines with fewer than two fields are skipped and returned separately."""
    f = lines.withColumn("_f", java_split(F.col("line"), " "))
    ok = F.size("_f") >= 2
    good = f.where(ok).select(F.get(F.col("_f"), 0).alias("caller"),
                              F.get(F.col("_f"), 1).alias("callee"), "line")
    return good, f.where(~ok).select("file", "line")
