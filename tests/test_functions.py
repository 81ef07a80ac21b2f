import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellflow.functions import bucket_of, decode_list, java_split, rotate_key, strict_bigint, tokens
from cellflow.functions.keys import bucket_bounds, bucket_of_value, hex_splits
from cellflow.functions.text import try_int


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_tokens_use_classic_whitespace_only(spark):
    # vertical tab and no-break space are not separators; form feed is
    assert one(spark, tokens("s"), "a\tb\x0bc\fd e f\r") == ["a", "b\x0bc", "d", "e f"]
    assert one(spark, tokens("s"), "   ") == []
    assert one(spark, tokens("s"), "fox") == ["fox"]


def test_java_split_drops_trailing_empties(spark):
    assert one(spark, java_split("s"), "a  b ") == ["a", "", "b"]
    assert one(spark, java_split("s"), " a") == ["", "a"]
    assert one(spark, java_split("s"), "   ") == []
    assert one(spark, java_split("s"), "") == [""]


def test_rotate_key_and_inverse(spark):
    assert one(spark, rotate_key("s", 3), "100101") == "101100"
    assert one(spark, rotate_key("s", 2), "200038") == "382000"
    assert one(spark, rotate_key("s", 3), "abc") == "abc"
    assert one(spark, rotate_key(rotate_key("s", 3), -3), "123456789") == "123456789"


def test_decode_list_both_encodings(spark):
    assert one(spark, decode_list("s"), "a;b;a") == ["a", "b", "a"]
    assert one(spark, decode_list("s"), "[a, b , c]") == ["a", "b", "c"]
    assert one(spark, decode_list("s"), "[]") == []
    assert one(spark, decode_list("s"), "") == []
    assert one(spark, decode_list("s"), "[0012;,x]") == ["0012", "x"]
    assert one(spark, decode_list("s"), None) is None


def test_strict_integers(spark):
    assert one(spark, strict_bigint("s"), " 12".strip()) == 12
    assert one(spark, try_int("s", 32), "2147483648") is None
    assert one(spark, try_int("s", 32), "-2147483648") == -(2**31)
    assert one(spark, try_int("s", 32), "+7") == 7
    assert one(spark, try_int("s", 32), "1e3") is None
    with pytest.raises(PySparkException):
        one(spark, strict_bigint("s"), "12x")


def test_buckets_follow_binary_order():
    splits = ["02", "04", "06", "08"]
    assert bucket_of_value("05123", splits) == 2
    assert bucket_of_value("04", splits) == 2
    assert bucket_of_value("0", splits) == 0
    assert bucket_bounds(splits, 2) == ("04", "06")
    assert bucket_bounds(splits, 0) == (None, "02")
    assert hex_splits(0, 1000000000, 16)[0] == "0003b9aca0"
    assert len(hex_splits(0, 1000000000, 16)) == 15


def test_bucket_expression_matches_driver_side(spark):
    splits = ["3", "1", "2", "2"]
    keys = ["", "0", "1", "10", "2", "29", "3", "9"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["b"] for r in df.select("k", bucket_of(F.col("k"), splits).alias("b")).collect()}
    assert got == {k: bucket_of_value(k, splits) for k in keys}
