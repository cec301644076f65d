"""Helpers for applying Arrow UDFs to text columns and splitting text into word shingles or letter sequences."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice, repeat
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SHINGLE_SEED = 42
SPACE_CODE_POINT = ord(" ")

_TEXT_CHUNK_PATTERN = re.compile(r".{1,500000}\S{0,1000}", re.DOTALL)

# Maps each code point in the first two Unicode planes to its lowercase letter, or to a space for non-letters. 0 marks cases
# that need the fallback: "Σ" (context-dependent lowercase), "İ" (lowercases to two characters) and higher planes.
_LOWERCASE_LETTER_LOOKUP = np.array(
    [
        ord(c) if c.isalpha() else SPACE_CODE_POINT
        for c in map(str.lower, map(chr, range(2**17)))
    ],
    np.uint32,
)
_LOWERCASE_LETTER_LOOKUP[[ord("Σ"), ord("İ"), -1]] = 0


def encode_utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as the empty string."""
    return coalesce(text, lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the values of an ``encode_utf8`` column, replacing invalid UTF-8 with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def per_text(
    function: Callable[[str], Any], result_type: str, text: str | Column
) -> Column:
    """Apply ``function`` to each full text in an Arrow UDF. Only the text leaves the JVM. Return structs as tuples."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [function(decoded_text) for decoded_text in decode_utf8(texts)], arrow_type
        )

    return arrow_udf(apply_to_batch, spark_type)(encode_utf8(text))


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of ``shingle_words`` words, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words produces one shingle,
    and a text with no words produces none.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        np.uint64,
    )


def iter_letter_code_points(text: str) -> Iterator[np.ndarray]:
    """Yield the code points of the lowercased letter sequences, separated and surrounded by single spaces.

    Very long texts are split into chunks at word boundaries to bound the size of derived arrays.
    """
    for chunk in _TEXT_CHUNK_PATTERN.findall(text) or [""]:
        codes = _LOWERCASE_LETTER_LOOKUP.take(_code_points(f" {chunk} "), mode="clip")
        if np.count_nonzero(codes) < len(codes):
            codes = _code_points(f" {chunk.lower()} ")
            codes = np.where(
                np.strings.isalpha(codes.view("<U1")), codes, SPACE_CODE_POINT
            )
        is_letter = codes != SPACE_CODE_POINT
        follows_letter = np.concatenate(([True], is_letter[:-1]))
        yield codes[is_letter | follows_letter]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step to 64-bit values, so that every output bit depends on all input bits."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
