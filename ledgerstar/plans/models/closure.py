"""Closure risk prediction for active accounts."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    ifnull,
    least,
    lit,
    log10,
    log1p,
    log2,
    pmod,
    when,
    xxhash64,
)

from ledgerstar.functions.dates import as_date, day_of
from ledgerstar.functions.money import zero_if_null
from ledgerstar.functions.regression import fit_logistic
from ledgerstar.functions.text import equals
from ledgerstar.model import ACTIVE, TERMINATED
from ledgerstar.plans.star import Star
from ledgerstar.scratch import materialize
from ledgerstar.session import create_local_df
from ledgerstar.sources.catalog import Sources

FOLDS = 10


def account_closure_risk(
    spark: SparkSession, source: Sources | str, as_of: date | str = "2024-02-01"
) -> DataFrame:
    """Return each active account's predicted closure risk and its actual outcome from the change log.

    The model is a logistic regression on inactivity and balance features. Predictions are out-of-fold:
    each fold is scored by a model trained on the others, so an account's label never leaks into its
    score. The features are small integers, so all models are trained deterministically from counts per
    feature combination, computed in a single pass.
    """
    sources = Sources.open(spark, source)
    features = _feature_columns()
    accounts = materialize(
        _build_account_histories(sources, as_date(as_of)).select(
            col("AccountID").alias("account_id"),
            "closed",
            pmod(xxhash64("AccountID"), FOLDS).alias("fold"),
            *(value.cast("int").alias(name) for name, value in features.items()),
        ),
        "closure-features",
    )
    # The feature ranges limit this to about 60,000 combinations per fold, regardless of the number of accounts.
    counts = (
        accounts.groupBy("fold", *features)
        .agg(count("*"), count_if("closed"))
        .toArrow()
    )
    counts = np.array(sorted(zip(*counts.to_pydict().values())), dtype=float).reshape(
        -1, len(features) + 3
    )

    # The first feature is the intercept, which is only weakly regularized.
    penalty = np.array([0.01] + [1.0] * (len(features) - 1))
    models = []
    for fold in range(FOLDS):
        train = counts[counts[:, 0] != fold]
        models.append(
            (
                fold,
                fit_logistic(
                    train[:, 1:-2], train[:, -2], train[:, -1], penalty
                ).tolist(),
            )
        )

    logit = reduce(
        add, (col(name) * col("weights")[i] for i, name in enumerate(features))
    )
    with_weights = accounts.join(
        broadcast(create_local_df(spark, models, "fold long, weights array<double>")),
        "fold",
    )
    return with_weights.select(
        "account_id", "closed", (1 / (1 + exp(-logit))).alias("risk")
    )


def _build_account_histories(sources: Sources, as_of: date) -> DataFrame:
    """Return active accounts with their aggregated activity before ``as_of`` and their ``closed`` label."""
    star = Star(sources)
    days_ago = datediff(lit(as_of), day_of("TransactionDate"))
    activity = (
        star.transactions()
        .filter(days_ago > 0)
        .groupBy("AccountID")
        .agg(
            count("*").alias("transactions"),
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("seen_days"),
        )
    )
    change_log = sources.read("account_change")
    closures = (
        change_log.filter(equals("status", TERMINATED))
        .select(col("account_id").alias("AccountID"))
        .distinct()
    )
    return (
        star.accounts()
        .filter(equals("Status", ACTIVE))
        .join(activity, "AccountID", "left")
        .join(closures.withColumn("closed", lit(True)), "AccountID", "left")
        .fillna({"closed": False})
    )


def _feature_columns() -> dict[str, Column]:
    transaction_count = col("transactions")
    idle_days = col("idle_days")
    has_positive_balance = ifnull(col("Balance") > 0, lit(False))
    # Expected number of transactions during the idle period, at the account's historical rate.
    missed_transactions = (
        transaction_count * idle_days / (col("seen_days") - idle_days + 30)
    )

    def bucketize(value: Column, max_bucket: int) -> Column:
        return least(zero_if_null(floor(value)), lit(max_bucket))

    return {
        "constant": lit(1),
        "unused": transaction_count.isNull(),
        "idle_months": bucketize(idle_days / 30, 6),
        "missed": bucketize(2 * log1p(missed_transactions), 8),
        "activity": bucketize(log2(transaction_count + 1), 8),
        "empty": ~has_positive_balance,
        "wealth": bucketize(
            2 * log10(when(has_positive_balance, col("Balance") + 1)), 26
        ),
    }
