"""Similarity self-join that finds all string pairs within edit distance 2, without a cross join.

Each string is split into three segments. Two edits affect at most two of them, so any match contains the third,
possibly shifted (the pigeonhole filter of Li et al., 2011). Candidate pairs come from a join on shared segments.

Matching strings still match once their shared segment is removed. Oversized buckets are therefore refined by removing
that segment and any common prefix and suffix, then repeating the process on the remainders. A string has at most twelve
signatures per bucket and iteration. There is no sampling or truncation, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    equal_null,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    reverse,
    sequence,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from ledgerstar.operators.joins import lookup_join
from ledgerstar.scratch import materialize
from ledgerstar.session import shuffle_partitions

MAX_DISTANCE = 2
CROWDED = 100

_SEGMENTS = MAX_DISTANCE + 1


def find_similar_pairs(texts: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return pairs ``text_a`` < ``text_b`` that share the blocking key ``block`` and have a ``distance`` of 1 or 2.

    ``texts`` must hold distinct rows of the ``block`` columns and a non-empty ``text``, and should be cheap to read.
    """
    # Each string probes for strings that are ``longer`` (0, 1 or 2) characters shorter than itself.
    # ``is_own`` marks its index entries, which other strings' probes match against.
    entries = texts.withColumn(
        "longer", explode(sequence(lit(0), lit(MAX_DISTANCE)))
    ).withColumns(
        {"bucket": xxhash64(*block), "rest": col("text"), "is_own": col("longer") == 0}
    )
    pair_dfs = []
    while True:
        signatures = _signatures(entries, block)
        # Very short remainders all match each other, so their buckets can't be refined, whatever their size.
        bucket_sizes = (
            signatures.filter(col("is_own") & (F.length("rest") > MAX_DISTANCE))
            .groupBy("bucket")
            .count()
        )
        oversized = materialize(
            bucket_sizes.filter(col("count") > CROWDED).select("bucket"), "crowded"
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, pair_dfs, _compare_candidates(signatures, block)
            ).distinct()
        pair_dfs.append(
            _compare_candidates(
                lookup_join(signatures, oversized, "bucket", "anti"), block
            )
        )
        entries = materialize(
            _strip_common_affixes(lookup_join(signatures, oversized, "bucket", "semi")),
            "crowded-texts",
        )


def _signatures(entries: DataFrame, block: Sequence[str]) -> DataFrame:
    """Generate one signature per entry, segment of the shorter string and shift.

    Each has a refined ``bucket`` and, in ``rest``, the remainder after removing the segment.
    """
    remainder, length_diff, segment, shift = map(
        col, ("rest", "longer", "segment", "shift")
    )
    length = F.length(remainder) - length_diff
    start, end = (
        floor(boundary * length / _SEGMENTS).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    # The middle segment is only needed when there is one edit on each side of it.
    shifts = array(array(lit(0)), sequence(length_diff - 1, lit(1)), array(length_diff))
    return (
        entries.select("*", posexplode(shifts).alias("segment", "shifts"))
        .withColumn("shift", explode("shifts"))
        .filter((length >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .select(
            *block,
            "text",
            "longer",
            xxhash64(
                "bucket", length, segment, remainder.substr(start + 1, end - start)
            ).alias("bucket"),
            concat(left(remainder, start), substr(remainder, end + 1)).alias("rest"),
            (col("is_own") & (shift == 0)).alias("is_own"),
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``. Edit distances within the bucket are unchanged."""
    remainder = col("rest")
    affix_lengths = entries.groupBy("bucket").agg(
        _common_prefix_length(remainder).alias("prefix"),
        least(
            _common_prefix_length(reverse(remainder)),
            F.min(F.length(remainder)) - _common_prefix_length(remainder),
        ).alias("suffix"),
    )
    stripped = remainder.substr(
        col("prefix") + 1, F.length(remainder) - col("prefix") - col("suffix")
    )
    return (
        lookup_join(entries, materialize(affix_lengths, "ends"), "bucket")
        .withColumn("rest", stripped)
        .drop("prefix", "suffix")
    )


def _common_prefix_length(text: Column) -> Column:
    """Build an aggregate for a group's common prefix length, which equals that of its min and max strings."""
    min_chars = split(F.min(text), "")
    max_chars = split(F.max(text), "")
    char_matches = array_append(zip_with(min_chars, max_chars, equal_null), False)
    return least(
        array_position(char_matches, False).cast("int") - 1, F.length(F.min(text))
    )


def _compare_candidates(signatures: DataFrame, block: Sequence[str]) -> DataFrame:
    """Return the candidate pairs in each bucket that are within ``MAX_DISTANCE``, with their edit distance.

    Pairs are compared in one direction, with the shorter or lexicographically smaller string on the index side.
    Signatures far outnumber the input strings, which Spark's size estimate misses, so the join is forced to
    use all shuffle partitions and a sort-merge strategy instead of a broadcast.
    """
    join_keys = ["bucket", *block]
    text = col("text")
    indexed_text = col("owner")
    signatures = signatures.repartition(
        shuffle_partitions(signatures.sparkSession), *join_keys
    )
    index_df = signatures.filter("is_own").select(*join_keys, text.alias("owner"))
    distance = when(
        (col("longer") > 0) | (indexed_text < text),
        levenshtein(text, indexed_text, MAX_DISTANCE),
    )
    return (
        signatures.join(index_df.hint("merge"), join_keys)
        .select(
            *block,
            least(text, indexed_text).alias("text_a"),
            greatest(text, indexed_text).alias("text_b"),
            distance.alias("distance"),
        )
        .filter(col("distance") > 0)
    )
