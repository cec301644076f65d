"""Helpers to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier_column(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters or joins reference it.

    Spark inlines a projected column's expression when it pushes down a filter or traces a join key through the
    projection. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expression)))
