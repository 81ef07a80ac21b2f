"""Token statistics over line files: word counts, per-file frequencies, inverted index, distinct
lines, per-file top tokens and vocabulary sizes.

Input is a Lines DataFrame ``(file string, line string)``. Tokens are maximal runs of characters
other than space, tab, LF, CR and FF, kept exactly (no case folding or normalisation). All counts
are hash aggregations with map-side combining, so hot tokens and hot files are pre-aggregated
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.text import tokens
from cellflow.operators.ordering import top_k_per_group
from cellflow.session import stored


def token_rows(lines: DataFrame, keep_file: bool = False) -> DataFrame:
    """One row per token occurrence."""
    cols = [F.col("file")] if keep_file else []
    return lines.select(*cols, F.explode(tokens("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, count)`` over every line; repeated lines count each time."""
    return token_rows(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_frequencies(lines: DataFrame) -> DataFrame:
    """``(word, file, count)``: occurrences of each token in each file."""
    return (token_rows(lines, keep_file=True).groupBy("word", "file")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("word", "file", "count"))


def inverted_index(lines: DataFrame) -> DataFrame:
    """``(word, postings)`` where postings is ``file:count;`` per file in binary file order."""
    tf = term_frequencies(lines)
    postings = F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("file", "count"))),
                    lambda s: F.concat(s["file"], F.lit(":"), s["count"].cast("string"), F.lit(";"))),
        "")
    return tf.groupBy("word").agg(postings.alias("postings"))


def distinct_lines(*inputs: DataFrame) -> DataFrame:
    """Union of the ``line`` column of all inputs with exact duplicates removed."""
    lines = inputs[0].select("line")
    for other in inputs[1:]:
        lines = lines.unionByName(other.select("line"))
    return lines.distinct()


def initial_route(word_col: str = "word"):
    """Lower-cased first character when it is an ASCII letter, else ``other``."""
    first = F.substring(F.col(word_col), 1, 1)
    return F.when(first.rlike("^[A-Za-z]$"), F.lower(first)).otherwise(F.lit("other"))


def word_count_by_initial(lines: DataFrame) -> DataFrame:
    """``(route, word, count)``: word counts tagged with the output folder they belong to."""
    wc = word_count(lines)
    return wc.select(initial_route().alias("route"), "word", "count")


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of each file, ties by word in binary order."""
    tf = term_frequencies(lines)
    top = top_k_per_group(tf, ["file"], [F.col("count").desc(), F.col("word").asc()], k)
    return top.select("file", F.col("rank").cast("int").alias("rank"), "word", "count")


def approx_distinct_words_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each file's vocabulary size (relative standard deviation
    ``rsd``); sketches merge map-side, so a huge file needs no single-task pass."""
    return (token_rows(lines, keep_file=True).groupBy("file")
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))


def tf_idf(lines: DataFrame) -> DataFrame:
    """``(word, file, weight)``: occurrences in the file times ``ln(files / files with the word)``.

    Files without any token count as files. A word of every file has weight 0.
    """
    files = lines.agg(F.count_distinct("file")).first()[0]
    tf = term_frequencies(lines)
    spread = tf.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    weight = F.col("count") * F.log(F.lit(files) / F.col("having"))
    return tf.join(spread, "word").select("word", "file", weight.alias("weight"))


def unanswered(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct values of ``text`` whose tokens no single file holds all of; texts without a token are left out.

    Lines without a file answer nothing. A file that answers a text holds its rarest token, so only the files of that
    one are looked at, and none if it is the only one.

    Both the tokens asked for and the files that hold them are stored, as each is used several times. Spark then knows
    how few tokens are asked for, and drops all others where it reads the lines.
    """
    asked = stored(texts.select("text").distinct().select("text", F.explode(F.array_distinct(tokens("text"))).alias("word")), "asked-words")
    held = stored(token_rows(lines.where(F.col("file").isNotNull()), keep_file=True).distinct()
                  .join(asked.select("word").distinct(), "word", "left_semi"), "held-words")
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    rarest = (asked.join(spread, "word", "left").groupBy("text")
              .agg(F.min(F.struct(F.coalesce("files", F.lit(0)).alias("files"), "word")).alias("rarest"), F.count(F.lit(1)).alias("needed"))
              .where("needed > 1 or rarest.files = 0"))
    near = rarest.select("text", "needed", F.col("rarest.word").alias("word")).join(held, "word").select("text", "needed", "file")
    answered = (near.join(asked, "text").join(held, ["word", "file"], "left_semi").groupBy("text", "file", "needed")
                .agg(F.count(F.lit(1)).alias("found")).where("found = needed"))
    return rarest.select("text").join(answered, "text", "left_anti")
