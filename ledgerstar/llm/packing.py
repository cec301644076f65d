"""Pack documents into training sequences of several allowed lengths, using variable-capacity best-fit bin packing.

Chunks are placed longest first, each in the open sequence with the tightest fit, regardless of its capacity. If none
has room, a new sequence is opened at the length with the lowest cost per token it can be filled with. Finally, each
sequence shrinks to the cheapest length that fits its contents. Only documents that exceed the maximum length are split.

Chunks are hash-partitioned into shards of bounded size, which are packed independently. Each shard is a random sample
of the corpus, so it has short chunks to fill the gaps left by long ones.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerstar.llm.repeats import explode_repeats
from ledgerstar.scratch import materialize

SEQUENCE_LENGTHS = (512, 1_024, 2_048, 4_096, 8_192)
CHUNKS_PER_SHARD = 10_000

_COPIES_AT_ONCE = 10_000
_ARRAY_COLUMN_NAMES = {
    "id": "doc_ids",
    "copy": "copies",
    "offset": "offsets",
    "length": "lengths",
}


def compute_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_parity: float = 65_536,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens: fixed overhead plus token and attention costs.

    Attention cost is quadratic in the length and equals the token cost at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    shard_pieces: int = CHUNKS_PER_SHARD,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    tokens_column: str | None = None,
) -> DataFrame:
    """Return one row per packed sequence, with ``sequence_id``, ``capacity``, ``n_tokens``, ``padding`` and its chunks.

    ``costs`` maps each allowed sequence length to its cost. Chunks are described by four parallel arrays: ``doc_ids``,
    ``copies`` (the zero-based index among duplicate rows), and ``offsets`` and ``lengths`` in tokens.

    By default only lengths are shuffled. If ``tokens_column`` names an array of token ids, its size is used as the
    row's length, and each sequence also gets ``token_ids``: its chunks' tokens concatenated, without padding.

    Every token of every row is packed exactly once, including duplicate rows and null ids. Rows with a null or
    non-positive length are skipped, and empty input returns no sequences. Ties are broken by copy index and then by id,
    so the result is independent of partitioning. Other columns are ignored.
    """
    costs = compute_training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "there must be a permitted length, and lengths and costs must be positive"
        )
    max_length = max(costs)
    doc_length = array_size(tokens_column) if tokens_column else col(length_column)
    token_exprs = (
        [col(tokens_column).cast("array<int>").alias("tokens")] if tokens_column else []
    )
    lengths_df = docs.select(
        col(id_column).alias("id"),
        doc_length.cast("bigint").alias("total"),
        *token_exprs,
    )
    counts_df = materialize(
        lengths_df.groupBy(lengths_df.columns).count(), "document-lengths"
    ).filter("total > 0")
    n_chunks = (
        counts_df.agg(F.sum(col("count") * ceil(col("total") / max_length))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_chunks / shard_pieces)

    def pack_shard(chunks: pa.Table) -> pa.Table:
        return _build_sequences(chunks, costs, n_shards)

    id_type = lengths_df.schema["id"].dataType.simpleString()
    schema = (
        "sequence_id bigint, capacity bigint, n_tokens bigint, padding bigint, "
        f"doc_ids array<{id_type}>, copies array<bigint>, offsets array<bigint>, lengths array<bigint>"
        f"{', token_ids array<int>' if token_exprs else ''}"
    )
    sharded_df = (
        _split_into_chunks(counts_df, max_length)
        .withColumn("hash", xxhash64("*"))
        .withColumn("shard", pmod("hash", n_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack chunks by best fit in the given order. Return each chunk's bin index and each bin's final capacity."""
    bin_ids, loads = [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            bin_id = len(loads)
            loads.append(0)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        bin_ids.append(bin_id)
        loads[bin_id] += length
        remaining_tokens -= length
    return bin_ids, [
        min((cost, size) for size, cost in costs.items() if size >= load)[1]
        for load in loads
    ]


def _split_into_chunks(counts_df: DataFrame, max_length: int) -> DataFrame:
    """Explode rows into numbered copies and split each, with any tokens, into chunks of at most ``max_length``."""
    doc_length = col("total")
    offset = col("offset")
    chunk_length = least(doc_length - offset, lit(max_length))
    token_exprs = (
        [F.slice("tokens", offset + 1, chunk_length).alias("tokens")]
        if "tokens" in counts_df.columns
        else []
    )
    return (
        explode_repeats(counts_df, ["id", "total"], _COPIES_AT_ONCE)
        .withColumn(
            "offset", explode(sequence(lit(0), doc_length - 1, lit(max_length)))
        )
        .select(
            "id",
            col("repeat").alias("copy"),
            "offset",
            chunk_length.alias("length"),
            *token_exprs,
        )
    )


def _build_sequences(
    chunks: pa.Table, costs: Mapping[int, float], n_shards: int
) -> pa.Table:
    tiebreakers = ((name, "ascending") for name in ("copy", "id", "offset", "hash"))
    chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
    bin_ids, capacities = map(
        np.array, pack_best_fit(chunks["length"].to_pylist(), costs)
    )
    chunks = chunks.take(np.argsort(bin_ids, kind="stable"))
    bin_offsets = np.concatenate(([0], np.cumsum(np.bincount(bin_ids))))
    loads = np.add.reduceat(chunks["length"].to_numpy(), bin_offsets[:-1])
    array_columns = {
        name: pa.ListArray.from_arrays(bin_offsets, chunks[field].combine_chunks())
        for field, name in _ARRAY_COLUMN_NAMES.items()
    }
    if "tokens" in chunks.column_names:
        tokens = chunks["tokens"].combine_chunks().flatten()
        array_columns["token_ids"] = pa.ListArray.from_arrays(
            np.concatenate(([0], np.cumsum(loads))), tokens
        )
    sequence_ids = np.arange(len(loads)) * n_shards + chunks["shard"][0].as_py()
    scalar_columns = {
        "sequence_id": sequence_ids,
        "capacity": capacities,
        "n_tokens": loads,
        "padding": capacities - loads,
    }
    return pa.table(scalar_columns | array_columns)
