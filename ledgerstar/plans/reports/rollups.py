"""Rollup and cube reports.

The fact table is pre-aggregated to the finest grain before it is expanded into grouping sets. Distinct
counts are additive across those groups because each account or customer belongs to only one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    row_number,
    when,
)

from ledgerstar.functions.money import total
from ledgerstar.operators.joins import lookup_join
from ledgerstar.plans.reports.activity import transactions_with_customer
from ledgerstar.plans.star import Star, StarLocation

AGE_BANDS = ((0, 24), (25, 44), (45, 64), (65, 120))


def geography_rollup(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Roll up transaction count, amount and distinct customers by month, state and city.

    Transactions with an unknown location are kept, with null state or city names.
    """
    star = Star.open(spark, source)
    customer_months = (
        transactions_with_customer(star, "TransactionMonth", "Amount", how="left")
        .groupBy("CustomerID", col("TransactionMonth").alias("month"))
        .agg(count("*").alias("rows"), F.sum("Amount").alias("sum"))
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("CustomerID").orderBy("month")) == 1,
        )
    )
    customers = star.customers("CustomerID", "StateName", "CityName").withColumn(
        "is_known", lit(True)
    )
    city_totals = (
        customer_months.join(customers, "CustomerID", "left")
        .groupBy(
            "month",
            col("StateName").alias("state_name"),
            col("CityName").alias("city_name"),
        )
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("sum").alias("sum"),
            count("is_known").alias("in_month"),
            count_if(col("is_known") & col("is_first")).alias("first_seen"),
        )
    )
    gid = grouping_id()
    level = (
        when(gid == 0, "city")
        .when(gid == 1, "state")
        .when(gid == 3, "month")
        .otherwise("all")
    )
    return (
        city_totals.rollup("month", "state_name", "city_name")
        .agg(
            level.alias("level"),
            F.sum("rows").alias("transactions"),
            total("sum").alias("amount"),
            # The grand total counts only each customer's first month to avoid double counting.
            when(level == "all", F.sum("first_seen"))
            .otherwise(F.sum("in_month"))
            .alias("customers"),
        )
        .select(
            "level",
            "month",
            "state_name",
            "city_name",
            "transactions",
            "amount",
            "customers",
        )
    )


def demographic_cube(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Build a cube of transaction count, amount and distinct accounts by gender, age band and account type.

    ``rolled_up`` is a bitmask that distinguishes subtotal nulls from missing values: 4 means all genders,
    2 all age bands and 1 all account types.
    """
    star = Star.open(spark, source)
    age_band = coalesce(
        *(
            when(col("Age").between(low, high), f"{low}-{high}")
            for low, high in AGE_BANDS
        )
    )
    customers = star.customers("CustomerID", "Gender", "Age").select(
        "CustomerID", col("Gender").alias("gender"), age_band.alias("age_band")
    )
    accounts = lookup_join(
        star.accounts("AccountID", "CustomerID", "AccountType"), customers, "CustomerID"
    )
    segment_totals = (
        star.transactions()
        .groupBy("AccountID")
        .agg(count("*").alias("rows"), F.sum("Amount").alias("sum"))
        .join(accounts, "AccountID", "left")
        .groupBy("gender", "age_band", col("AccountType").alias("account_type"))
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("sum").alias("sum"),
            count("*").alias("used"),
        )
    )
    return (
        segment_totals.cube("gender", "age_band", "account_type")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("transactions"),
            total("sum").alias("amount"),
            F.sum("used").alias("accounts"),
        )
        .select(
            "rolled_up",
            "gender",
            "age_band",
            "account_type",
            "transactions",
            "amount",
            "accounts",
        )
    )
