"""Tests that sequence packing includes every token exactly once and keeps the training cost low."""

import random
from collections import Counter
from itertools import islice

import pytest

from ledgerstar.llm import packing
from ledgerstar.llm.packing import pack_best_fit, pack_sequences, compute_training_costs
from ledgerstar.session import create_local_df
from tests.helpers import rows
from tests.llm.helpers import with_clashing_columns

SCHEMA = "doc_id bigint, n_tokens int"
# The middle sequence length has the lowest cost per token.
COSTS = {4: 6, 10: 11, 20: 30}


@pytest.mark.parametrize(
    ("lengths", "bins", "capacities"),
    [
        ([15, 8, 2], [0, 1, 1], [20, 10]),
        ([4, 4, 2, 2], [0, 0, 0, 1], [10, 4]),
        ([7, 7, 3, 3], [0, 1, 0, 1], [10, 10]),
        ([3, 9], [0, 1], [4, 10]),
        ([], [], []),
    ],
    ids=[
        "the tightest bin",
        "the cheapest size",
        "the earlier of two",
        "shrunk to its contents",
        "nothing",
    ],
)
def test_best_fit_assigns_expected_bins_and_capacities(lengths, bins, capacities):
    assert pack_best_fit(lengths, COSTS) == (bins, capacities)


@pytest.fixture(scope="module")
def lengths() -> list[tuple]:
    """Generate web-crawl-like lengths, edge cases, and duplicates of one row that make up a third of the rows."""
    rng = random.Random(0)
    typical = [
        (doc_id, round(rng.lognormvariate(6, 1.2)) + 1) for doc_id in range(4_000)
    ]
    edge_cases = [
        (-1, None),
        (-2, 0),
        (-3, -5),
        (None, 7),
        (None, 7),
        (-4, 8_192),
        (-5, 8_193),
        (-6, 3_000_000),
        (-6, 9),
    ]
    return typical + edge_cases + [(-7, 300)] * 2_000


@pytest.mark.parametrize("shard_pieces", [10_000, 700])
def test_packs_every_token_once_with_little_padding(spark, lengths, shard_pieces):
    docs = with_clashing_columns(create_local_df(spark, lengths, SCHEMA))
    sequences = pack_sequences(docs, shard_pieces=shard_pieces).collect()
    chunks = Counter(
        chunk
        for row in sequences
        for chunk in zip(row.doc_ids, row.copies, row.offsets, row.lengths)
    )
    assert chunks == Counter(
        (doc_id, copy, offset, min(n_tokens - offset, 8_192))
        for (doc_id, n_tokens), n_copies in Counter(lengths).items()
        for copy in range(n_copies)
        for offset in range(0, n_tokens or 0, 8_192)
    )
    assert len({seq.sequence_id for seq in sequences}) == len(sequences)
    for seq in sequences:
        assert seq.n_tokens == sum(seq.lengths) == seq.capacity - seq.padding
        assert seq.capacity == min(
            size for size in compute_training_costs() if size >= seq.n_tokens
        )
    assert sum(seq.padding for seq in sequences) < 0.005 * sum(
        seq.capacity for seq in sequences
    )


def test_variable_length_packing_costs_less_than_fixed_max_length(lengths):
    chunk_lengths = sorted(
        (min(n_tokens, 8_192) for _, n_tokens in lengths[:4_000]), reverse=True
    )
    costs = compute_training_costs()
    variable_cost, fixed_cost = (
        sum(map(costs.get, pack_best_fit(chunk_lengths, cost_table)[1]))
        for cost_table in (costs, {8_192: costs[8_192]})
    )
    assert variable_cost < 0.97 * fixed_cost


def test_output_is_independent_of_partitioning(spark, lengths):
    docs = create_local_df(spark, lengths, SCHEMA)
    assert rows(pack_sequences(docs)) == rows(pack_sequences(docs.repartition(5)))


def test_redistributing_heavily_duplicated_row_does_not_change_output(
    spark, lengths, monkeypatch
):
    docs = create_local_df(spark, lengths, SCHEMA)
    expected = rows(pack_sequences(docs))
    monkeypatch.setattr(packing, "_COPIES_AT_ONCE", 7)
    assert rows(pack_sequences(docs)) == expected


def test_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    records = [
        (doc_id, rng.choices(range(50_000), k=rng.randrange(70)))
        for doc_id in range(200)
    ]
    records += [(None, [1, 2, 3])] * 100 + [(-1, None), (-2, [4, 5]), (-2, [6, 7])]
    docs = with_clashing_columns(
        create_local_df(spark, records, "doc_id bigint, tokens array<int>")
    )
    packed_df = pack_sequences(docs, COSTS, shard_pieces=100, tokens_column="tokens")
    chunks = Counter()
    for row in packed_df.collect():
        tokens = iter(row.token_ids)
        chunks.update(
            zip(
                row.doc_ids,
                row.offsets,
                [tuple(islice(tokens, length)) for length in row.lengths],
            )
        )
        assert len(row.token_ids) == row.n_tokens
    assert chunks == Counter(
        (doc_id, offset, tuple(tokens[offset : offset + 20]))
        for doc_id, tokens in records
        for offset in range(0, len(tokens or ()), 20)
    )
    assert rows(
        pack_sequences(
            docs.repartition(5), COSTS, shard_pieces=100, tokens_column="tokens"
        )
    ) == rows(packed_df)
    assert rows(pack_sequences(docs.limit(0), tokens_column="tokens")) == []


def test_empty_input_returns_no_rows_and_empty_cost_table_raises(spark):
    assert rows(pack_sequences(create_local_df(spark, [], SCHEMA))) == []
    with pytest.raises(ValueError):
        pack_sequences(create_local_df(spark, [], SCHEMA), {})
