"""Daily transaction volume forecasts per branch."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    when,
)

from ledgerstar.functions.dates import as_date, day_of
from ledgerstar.functions.money import zero_if_null
from ledgerstar.functions.regression import fit_poisson
from ledgerstar.plans.star import Star, StarLocation
from ledgerstar.scratch import materialize

BASELINE_DAYS = 28
# A branch's share of total volume drifts slowly, so observations decay with a six-month half-life.
HALF_LIFE_DAYS = 182
# Bank-wide weekly and monthly seasonality changes even more slowly.
PATTERN_HALF_LIFE_DAYS = 728


def branch_volume_forecast(
    spark: SparkSession,
    source: StarLocation,
    start_date: date | str = "2024-01-18",
    days: int = 14,
) -> DataFrame:
    """Forecast each branch's daily transaction count from transactions posted before ``start_date``.

    A single branch has too little data to estimate weekday and payday effects, so these are fitted
    bank-wide and the forecast is allocated by branch share. ``baseline`` (the mean of the last four
    weeks) and ``actual`` are included for evaluation.
    """
    star = Star.open(spark, source)
    start = as_date(start_date)
    history = star.transactions().filter(
        day_of("TransactionDate") < start + timedelta(days=days)
    )
    offset, count = col("offset"), col("count")
    by_day = history.groupBy(
        "BranchID", datediff(day_of("TransactionDate"), lit(start)).alias("offset")
    )
    counts = materialize(by_day.count(), "volumes")
    # Integer weights keep sums independent of row order. The minimum of 1 ensures that every day contributes.
    weight = greatest(
        F.round(1000 * F.pow(0.5, -offset / HALF_LIFE_DAYS)).cast("bigint"), lit(1)
    )
    daily_totals = sorted(
        counts.filter(offset < 0)
        .groupBy("offset")
        .agg(F.sum(count), F.sum(weight * count))
        .collect()
    )
    volumes = {day: volume for day, volume, _ in daily_totals}
    total_weight = sum(row[2] for row in daily_totals) or 1

    branch_stats = (
        counts.filter(offset < 0)
        .groupBy("BranchID")
        .agg(
            (F.sum(weight * count) / total_weight).alias("share"),
            (F.sum(when(offset >= -BASELINE_DAYS, count)) / BASELINE_DAYS).alias(
                "baseline"
            ),
        )
    )
    return (
        star.branches("BranchID")
        .join(branch_stats, "BranchID", "left")
        .select(
            "*",
            posexplode(lit(_forecast_bank_volume(volumes, start, days))).alias(
                "offset", "bank_volume"
            ),
        )
        .join(counts.filter(offset >= 0), ["BranchID", "offset"], "left")
        .select(
            col("BranchID").alias("branch_id"),
            date_add(lit(start), offset).alias("day"),
            (zero_if_null("share") * col("bank_volume")).alias("forecast"),
            zero_if_null("baseline").alias("baseline"),
            zero_if_null("count").alias("actual"),
        )
    )


def _forecast_bank_volume(
    volumes: dict[int, int], start: date, days: int
) -> list[float]:
    """Forecast bank-wide daily volume with a Poisson regression on trend, weekday and day of month.

    Days with no transactions are treated as outages and are absent from ``volumes``. The trend saturates in the
    distant past and weights decay with age, so placeholder dates such as 1900-01-01 can't distort the fit.
    """
    if not volumes:
        return [0.0] * days

    def encode_day(offset: int) -> list[float]:
        day = start + timedelta(days=offset)
        return [
            1,
            np.tanh(offset / 365),
            *np.eye(7)[day.weekday()],
            *np.eye(31)[day.day - 1],
        ]

    def build_features(offsets: Iterable[int]) -> np.ndarray:
        return np.array([encode_day(offset) for offset in offsets])

    counts = np.array(list(volumes.values()), dtype=float)
    decay_weights = 0.5 ** (
        (max(volumes) - np.array(list(volumes))) / PATTERN_HALF_LIFE_DAYS
    )
    mean_volume = np.average(counts, weights=decay_weights)
    # Regularization strength is expressed in days of average volume. The intercept is almost unpenalized.
    penalty = mean_volume * np.array([0.001, 1.0, *[0.5] * 7, *[3.0] * 31])
    coefficients = fit_poisson(
        build_features(volumes),
        decay_weights * mean_volume,
        decay_weights * counts,
        penalty,
    )
    return (mean_volume * np.exp(build_features(range(days)) @ coefficients)).tolist()
