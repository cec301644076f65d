"""Imputation of missing transaction types, which the balance report would otherwise count as outgoing.

The model is naive Bayes on amount magnitude, amount roundness and hour of day. It is a bounded-size table
of counts, so training is a single aggregation and scoring needs no shuffle.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    hour,
    ifnull,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from ledgerstar.functions.dates import as_date, day_of
from ledgerstar.model import TRANSACTION_TYPES, Table
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.sources.warehouse import Warehouse

TYPE_MODEL = Table("TransactionTypeModel", key=("feature", "value"))

# The first feature is constant across rows, so it encodes the class prior.
FEATURES = ("prior", "size", "roundness", "hour")

# Roundness is the number of these units that divide the amount evenly.
ROUND_UNITS = (1, 10, 100, 1_000, 10_000, 50_000, 100_000)


def transaction_type_imputation(
    spark: SparkSession,
    source: StarLocation,
    warehouse: Warehouse | str | None = None,
    test_from: date | str = "2024-01-01",
) -> DataFrame:
    """Train on labeled transactions before ``test_from``, save the model, and predict types for the rest.

    Predictions cover all rows with a null type, plus all rows from ``test_from`` onward as a holdout set.
    """
    transactions = Star.open(spark, source).transactions()
    is_holdout = day_of("TransactionDate") >= as_date(test_from)
    model = Warehouse.open(spark, warehouse).replace(
        TYPE_MODEL, train_type_model(transactions.filter(~is_holdout))
    )
    return predict_types(
        transactions.filter(isnull("TransactionType") | is_holdout), model
    ).select(
        col("TransactionID").alias("transaction_id"),
        col("TransactionType").alias("actual_type"),
        "predicted_type",
        "confidence",
    )


def train_type_model(transactions: DataFrame) -> DataFrame:
    """Return an ``evidence`` array per ``feature`` and ``value``, with log weights in ``TRANSACTION_TYPES`` order."""
    labeled = _with_features(
        transactions.filter(col("TransactionType").isin(*TRANSACTION_TYPES))
    )
    counts = labeled.groupBy("TransactionType", *FEATURES).count()

    def smoothed_count(label: str) -> Column:
        return (
            1 + F.sum(when(col("TransactionType") == label, col("count")).otherwise(0))
        ).alias(label)

    def log_weight(label: str) -> Column:
        class_total = F.sum(label).over(Window.partitionBy("feature"))
        return log(
            when(col("feature") == "prior", col(label)).otherwise(
                col(label) / class_total
            )
        )

    return (
        counts.unpivot(["TransactionType", "count"], list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(*map(smoothed_count, TRANSACTION_TYPES))
        .select(
            "feature",
            "value",
            array(*map(log_weight, TRANSACTION_TYPES)).alias("evidence"),
        )
    )


def predict_types(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and its probability, ``confidence``, to fact rows. Unseen feature values are ignored."""
    df = _with_features(transactions)
    for name in FEATURES:
        weights = (
            model.filter(col("feature") == name)
            .select("value", "evidence")
            .toDF(name, f"{name}_evidence")
        )
        df = df.join(broadcast(weights), name, "left")

    def score_class(index: int) -> Column:
        return exp(
            reduce(
                add,
                (ifnull(col(f"{name}_evidence")[index], lit(0.0)) for name in FEATURES),
            )
        )

    df = df.withColumns(
        {label: score_class(index) for index, label in enumerate(TRANSACTION_TYPES)}
    )
    max_score = greatest(*TRANSACTION_TYPES)
    return df.select(
        *transactions.columns,
        coalesce(
            *(when(col(label) == max_score, label) for label in TRANSACTION_TYPES)
        ).alias("predicted_type"),
        (max_score / reduce(add, map(col, TRANSACTION_TYPES))).alias("confidence"),
    )


def _with_features(transactions: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, each with at most about 60 distinct values. A null amount is encoded as -1."""
    cents = col("cents")
    magnitude = floor(2 * log1p(cents / 100))
    roundness = reduce(
        add, ((cents % (100 * unit) == 0).cast("int") for unit in ROUND_UNITS)
    )
    values = (lit(0), magnitude, roundness, hour("TransactionDate"))
    return transactions.withColumn(
        "cents", F.abs(col("Amount") * 100).cast("bigint")
    ).withColumns(
        {
            name: ifnull(value, lit(-1)).cast("int")
            for name, value in zip(FEATURES, values)
        }
    )
