"""Tests for converting source floats to exact decimal amounts."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from ledgerstar.functions.money import to_amount
from ledgerstar.session import create_local_df


def convert_amounts(spark, values) -> list[Decimal | None]:
    df = create_local_df(spark, [(value,) for value in values], "number double")
    return [amount for (amount,) in df.select(to_amount(col("number"))).collect()]


def test_half_cents_round_away_from_zero_by_decimal_repr_at_any_magnitude(spark):
    rng = random.Random(0)
    integer_parts = (
        rng.randrange(-(10**digits) + 2, 10**digits - 1)
        for digits in range(1, 14)
        for _ in range(2000)
    )
    values = [
        float(f"{integer_part}.{rng.randrange(100):02d}5")
        for integer_part in integer_parts
    ]
    assert convert_amounts(spark, values) == [
        Decimal(repr(n)).quantize(Decimal("0.01"), ROUND_HALF_UP) for n in values
    ]


def test_missing_non_finite_and_overflowing_values_return_null(spark):
    assert (
        convert_amounts(
            spark, [None, float("nan"), float("-inf"), 1e13, -9999999999999.996]
        )
        == [None] * 5
    )
