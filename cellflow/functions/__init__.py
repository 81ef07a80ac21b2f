"""Column expressions shared by the operators. Every function returns a built-in Spark ``Column``."""

from cellflow.functions.keys import bucket_of, hex_splits, pad_left, rotate_key
from cellflow.functions.lists import decode_list, encode_list
from cellflow.functions.text import (
    WHITESPACE,
    base_name,
    java_split,
    strict_bigint,
    strict_int32,
    tokens,
)

__all__ = [
    "WHITESPACE", "base_name", "bucket_of", "decode_list", "encode_list", "hex_splits", "java_split",
    "pad_left", "rotate_key", "strict_bigint", "strict_int32", "tokens",
]
