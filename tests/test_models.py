"""Tests that validate estimates against exact results, searches against brute force, and models on holdout data."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, year

from ledgerstar.functions import regression
from ledgerstar.model import FACT, TRANSACTION_TYPES
from ledgerstar.operators import clustering
from ledgerstar.plans.models import (
    anomalies,
    closure,
    estimates,
    forecast,
    imputation,
    matching,
    segments,
)
from ledgerstar.plans.star import Star
from tests.helpers import account, at, edits_between, posted, query, rows, setting
from tests.odd_bank import generate_edge_case_tables


@pytest.fixture
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["sample", "odd_bank"])
def any_bank(request) -> str:
    return request.getfixturevalue(request.param)


def table(df) -> pd.DataFrame:
    return pd.DataFrame(rows(df), columns=df.columns)


def test_approx_active_accounts_are_close_to_exact_counts(spark, any_bank, warehouse):
    exact = query(
        any_bank,
        """SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, branch_id, count(*),
           count(DISTINCT account_id) FROM posted_transaction GROUP BY ROLLUP (month, branch_id)
           ORDER BY ALL NULLS FIRST""",
    ).fetchall()
    result = rows(
        estimates.approx_active_accounts(spark, any_bank, warehouse).drop("level")
    )
    assert [row[:3] for row in result] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - exact_row[3]) <= max(3, 0.05 * exact_row[3])
        for row, exact_row in zip(result, exact)
    )
    sketches_df = warehouse.read(estimates.ACCOUNT_SKETCHES)
    assert rows(estimates.estimate_active_accounts(sketches_df).drop("level")) == result


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, any_bank):
    groups = query(
        any_bank,
        """SELECT CAST(date_trunc('month', transaction_date) AS DATE), transaction_type, list(amount ORDER BY amount)
           FROM posted_transaction WHERE amount IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    groups = {(month, txn_type): amounts for month, txn_type, amounts in groups}
    result = estimates.approx_amount_quantiles(spark, any_bank).collect()
    assert len(result) == 3 * len(groups)
    for month, txn_type, percentile, size, amount in result:
        amounts, rank, tolerance = (
            groups[month, txn_type],
            size * percentile / 100,
            size / 1000 + 1,
        )
        assert size == len(amounts) and amount in amounts
        assert (
            bisect_left(amounts, amount) <= rank + tolerance
            and bisect_right(amounts, amount) >= rank - tolerance
        )


@pytest.mark.parametrize(
    "one_in", [5_000, 20], ids=["roomy sketch", "overflowing sketch"]
)
def test_all_heavy_hitters_are_found_within_error_bound(spark, any_bank, one_in):
    exact = dict(
        query(
            any_bank, "SELECT account_id, count(*) FROM posted_transaction GROUP BY ALL"
        ).fetchall()
    )
    threshold = sum(exact.values()) / one_in
    result = rows(estimates.approx_heavy_accounts(spark, any_bank, one_in))
    assert {row[0] for row in result} >= {
        account_id for account_id, count in exact.items() if count >= threshold
    }
    for account_id, count, total_rows in result:
        assert total_rows == sum(exact.values())
        assert abs(count - exact[account_id]) <= threshold / 2 <= exact[account_id]


@pytest.mark.parametrize("size_limit", ["10m", "-1"], ids=["small", "large"])
def test_similar_names_match_brute_force(spark, any_bank, size_limit):
    blocks = defaultdict(list)
    for cust_id, name, *block in query(
        any_bank, "FROM src_customer SELECT #1, #2, city_id, age ORDER BY 1"
    ).fetchall():
        if None not in block and (
            name := re.sub(" +", " ", (name or "").upper().strip(" "))
        ):
            blocks[tuple(block)].append((cust_id, name))
    pairs = (
        pair for customers in blocks.values() for pair in combinations(customers, 2)
    )
    expected = sorted(
        (a, b, distance)
        for (a, x), (b, y) in pairs
        if (distance := edits_between(x, y)) <= 2
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", size_limit):
        assert rows(matching.similar_customer_names(spark, any_bank)) == expected != []


def modularity_terms(source_dir: str, branch_ids) -> np.ndarray:
    """Return each branch pair's contribution to modularity when both are in the same community."""
    visits = query(
        source_dir, "SELECT DISTINCT account_id, branch_id FROM posted_transaction"
    ).df()
    incidence = pd.crosstab(visits.account_id, visits.branch_id)[
        list(branch_ids)
    ].to_numpy()
    weights = incidence.T @ incidence * (1 - np.eye(len(branch_ids)))
    normalized_weights = weights / weights.sum()
    return normalized_weights - np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )


def test_no_node_move_or_community_merge_improves_modularity(spark, any_bank, sample):
    result = table(segments.branch_communities(spark, any_bank))
    exact = query(
        any_bank,
        "SELECT branch_id, count(DISTINCT account_id) FROM posted_transaction GROUP BY 1",
    )
    assert list(zip(result.branch_id, result.accounts)) == sorted(exact.fetchall())
    assert (
        result.groupby("community_id").branch_id.transform("min") == result.community_id
    ).all()

    terms = modularity_terms(any_bank, result.branch_id)
    membership = pd.get_dummies(result.community_id).to_numpy(float)
    community_terms = membership.T @ terms @ membership
    affinity = (terms - np.diag(terms.diagonal())) @ membership
    assert 2 * (community_terms - np.diag(community_terms.diagonal())).max() <= 0.001
    assert (
        2 * (affinity.max(axis=1).clip(0) - (affinity * membership).sum(axis=1)).max()
        <= 0.001
    )
    assert community_terms.trace() >= 0.12 or any_bank != sample


def test_recovers_planted_communities_in_large_graph(spark, extracts):
    rng = random.Random(0)
    size = 60
    num_communities = 75
    visits = [
        rng.sample(range(i * size, (i + 1) * size), 4)
        for i in range(num_communities)
        for _ in range(3 * size)
    ]
    visits += [rng.sample(range(num_communities * size), 2) for _ in range(2_000)]
    txns = [
        posted(10**4 * n + branch, n, branch_id=branch)
        for n, branches in enumerate(visits)
        for branch in branches
    ]
    result_df = segments.branch_communities(spark, extracts(posted_transaction=txns))
    assert rows(result_df, "branch_id", "community_id") == [
        (branch, branch - branch % size) for branch in range(4_500)
    ]


def test_weakly_linked_branches_join_neighbors_and_isolated_branches_are_singletons(
    spark, extracts, as_if_large
):
    visits = [(1, 2)] * 5 + [(11, 12)] * 5 + [(2, 3), (12, 13), (99,)]
    txns = [
        posted(100 * n + branch, n, branch_id=branch)
        for n, branches in enumerate(visits)
        for branch in branches
    ]
    result_df = segments.branch_communities(spark, extracts(posted_transaction=txns))
    assert dict(rows(result_df, "branch_id", "community_id")) == {
        1: 1,
        2: 1,
        3: 1,
        11: 11,
        12: 11,
        13: 11,
        99: 99,
    }


def test_segments_are_compact_converged_and_independent_of_partitioning(
    spark, any_bank
):
    result = table(segments.customer_segments(spark, any_bank))
    exact = query(
        any_bank,
        """SELECT customer_id, ln(1 + count(*)), ln(1 + avg(abs(coalesce(amount, 0)))),
           count(*) FILTER (transaction_type = 'Deposit') / count(*)
           FROM posted_transaction JOIN src_account USING (account_id) JOIN src_customer USING (customer_id)
           GROUP BY 1 ORDER BY 1""",
    )
    assert np.allclose(result.iloc[:, :4], exact.df())

    points = result.iloc[:, 1:4].apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    distances = (
        (points.to_numpy()[:, None] - points.groupby(result.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert set(result.segment) == set(range(5))
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        distances[result.index, result.segment].sum()
        <= (points**2).to_numpy().sum() / 2
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert table(segments.customer_segments(spark, any_bank)).equals(result)


@pytest.mark.parametrize(
    "amounts", [["5"], ["5", "5", "6"], ["1", "1.01", "1.02", "1.03", "90000", "90000"]]
)
def test_segment_count_matches_distinct_feature_vectors_for_small_inputs(
    spark, extracts, amounts
):
    source = extracts(
        src_customer=[(n,) for n in range(9)],
        src_account=[account(n, n) for n in range(9)],
        posted_transaction=[
            posted(n, n, amount=amount) for n, amount in enumerate(amounts)
        ],
    )
    assert len(set(rows(segments.customer_segments(spark, source), "segment"))) == len(
        set(amounts)
    )


def test_type_imputation_meets_accuracy_threshold_and_saves_model(
    spark, sample, warehouse
):
    result = table(imputation.transaction_type_imputation(spark, sample, warehouse))
    holdout = result[result.actual_type.isin(TRANSACTION_TYPES)]
    assert (holdout.actual_type == holdout.predicted_type).mean() >= 0.6
    unlabeled_df = (
        Star.open(spark, sample).transactions().where("TransactionType IS NULL")
    )
    pred_df = imputation.predict_types(
        unlabeled_df, warehouse.read(imputation.TYPE_MODEL)
    )
    assert set(rows(pred_df, "TransactionID", "predicted_type")) < set(
        zip(result.transaction_id, result.predicted_type)
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_bank):
    star = Star.open(spark, odd_bank)
    altered_type = when(year("TransactionDate") >= 2024, "Payment").otherwise(
        col("TransactionType")
    )
    altered_star = star.having(
        FACT, star.transactions().withColumn("TransactionType", altered_type)
    )
    result, altered_result = (
        table(imputation.transaction_type_imputation(spark, src))
        for src in (star, altered_star)
    )
    assert result.drop(columns="actual_type").equals(
        altered_result.drop(columns="actual_type")
    )
    assert (
        result.predicted_type.isin(TRANSACTION_TYPES).all()
        and result.confidence.between(0, 1).all()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_closure_risk_meets_auc_threshold_and_is_calibrated(spark, sample_data, scale):
    result = table(closure.account_closure_risk(spark, str(sample_data / scale)))
    num_pos = result.closed.sum()
    num_neg = (~result.closed).sum()
    assert (result.risk.rank()[result.closed].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    ) >= 0.62
    assert abs(result.risk.mean() - result.closed.mean()) <= 0.03


def test_account_label_does_not_leak_into_its_own_risk_score(spark, odd_bank, extracts):
    before = table(closure.account_closure_risk(spark, odd_bank))
    assert before.risk.between(0, 1).all()
    row_index = before.closed.idxmin()
    tables = generate_edge_case_tables()
    closed_account = account(before.account_id[row_index], status="terminated")
    tables["account_change"].append((5000, at("2024-04-01"), "U", *closed_account))
    after = table(closure.account_closure_risk(spark, extracts(**tables)))
    assert after.closed[row_index] and after.risk[row_index] == before.risk[row_index]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_trailing_mean_baseline(spark, sample_data, scale):
    result = table(forecast.branch_volume_forecast(spark, str(sample_data / scale)))
    assert ((result.forecast - result.actual) ** 2).sum() <= 0.97 * (
        (result.baseline - result.actual) ** 2
    ).sum()


def test_forecast_covers_every_branch_without_lookahead(spark, odd_bank):
    star = Star.open(spark, odd_bank)
    truncated_star = star.having(
        FACT, star.transactions().where("TransactionDate < '2024-01-18'")
    )
    result, truncated_result = (
        table(forecast.branch_volume_forecast(spark, src))
        for src in (star, truncated_star)
    )
    assert (
        result.forecast.equals(truncated_result.forecast)
        and result.forecast.between(0, 1e6).all()
    )
    exact = query(
        odd_bank,
        """SELECT count(*) FILTER (day BETWEEN '2023-12-21' AND '2024-01-17') / 28, count(*) FILTER (day = wanted)
           FROM (SELECT branch_id, DATE '2024-01-18' + CAST(unnest(range(14)) AS INTEGER) AS wanted FROM src_branch)
           LEFT JOIN (SELECT branch_id, CAST(transaction_date AS DATE) AS day FROM posted_transaction) USING (branch_id)
           GROUP BY branch_id, wanted ORDER BY branch_id, wanted""",
    )
    assert list(zip(result.baseline, result.actual)) == exact.fetchall()


def test_lookback_includes_400_day_old_transactions(spark, extracts):
    closure_events = [
        (n, at("2024-03-01"), "U", *account(n, status="terminated")) for n in range(40)
    ]
    source = extracts(
        src_branch=[(1,), (2,)],
        src_account=[account(n) for n in range(80)],
        account_change=closure_events,
        posted_transaction=[posted(n, n, "2022-12-14") for n in range(40)],
    )
    risks = table(closure.account_closure_risk(spark, source)).risk
    assert risks[:40].min() > risks[40:].max()
    forecasts = (
        table(forecast.branch_volume_forecast(spark, source))
        .groupby("branch_id")
        .forecast
    )
    assert forecasts.min()[1] > forecasts.max()[2] == 0


@pytest.mark.parametrize(
    ("module", "limit", "job"),
    [
        (clustering, "MAX_PASSES", segments.customer_segments),
        (regression, "MAX_STEPS", closure.account_closure_risk),
    ],
)
def test_fit_raises_when_not_converged(
    spark, odd_bank, monkeypatch, module, limit, job
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(ArithmeticError):
        job(spark, odd_bank)


def test_injected_anomalies_score_highest_with_expected_reason(spark, extracts):
    baseline = {
        "moment": "2024-01-20 10:00",
        "amount": "50",
        "kind": "Payment",
        "branch_id": 1,
    }
    overrides = {"amount": {"amount": "5000"}, "hour": {"moment": "2024-01-20 03:00"}}
    overrides |= {"type": {"kind": "Transfer"}, "branch": {"branch_id": 9}}
    normal_txns = [
        posted(100 + n, n % 4, **baseline | {"amount": 40 + n % 21}) for n in range(400)
    ]
    anomalous_txns = [
        posted(n, n, **baseline | override)
        for n, override in enumerate(overrides.values())
    ]
    accounts = [account(0), account(1), account(2, opened=date(2024, 1, 21))]
    source = extracts(
        posted_transaction=normal_txns + anomalous_txns, src_account=accounts
    )
    scores_df = anomalies.transaction_anomaly_scores(spark, source)
    top_scores = table(scores_df).nlargest(4, "score").sort_index()
    assert list(zip(top_scores.transaction_id, top_scores.reason)) == list(
        enumerate(overrides)
    )
    assert list(top_scores.account_issue) == [None, None, "not_yet_open", "unknown"]


def test_every_edge_case_transaction_gets_a_finite_score(spark, odd_bank, as_if_large):
    scores = rows(
        anomalies.transaction_anomaly_scores(spark, odd_bank), "transaction_id", "score"
    )
    assert [row[0] for row in scores] == sorted(
        row[0] for row in generate_edge_case_tables()["posted_transaction"]
    )
    assert all(math.isfinite(score) and score >= 0 for _, score in scores)
