"""Tests comparing line amounts with exact decimal arithmetic on the stored float values."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import numpy as np
import pyarrow as pa

from rowtide.functions.money import line_amount, line_gross, to_cents

EDGE_CASES = [
    0,
    0.005,
    0.125,
    0.375,
    1.005,
    2.675,
    1e-30,
    99_999_992,
    1e8,
    3e38,
    float("inf"),
    float("nan"),
]


def round_to_cents(value: float | None) -> Decimal | None:
    if value is None or not abs(value) < 1e9:
        return None
    rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


def test_amounts_are_exact_at_half_cents_and_type_limits(spark):
    rng = Random(1)
    half_cents = np.float32(
        [rng.randrange(10 ** rng.randint(1, 9)) / 100 + 0.005 for _ in range(1000)]
    )
    boundary_values = np.concatenate(
        [half_cents, np.nextafter(half_cents, np.float32(0)), np.float32(EDGE_CASES)]
    )
    floats = [None, *boundary_values.tolist(), *(-boundary_values).tolist()]
    lines = {
        "unit_price": pa.array(floats, pa.float32()),
        "discount": pa.array(rng.sample(floats, len(floats)), pa.float32()),
        "quantity": pa.array(
            rng.choices([1, 3, 0, -2, 2**31 - 1, -(2**31), None], k=len(floats)),
            pa.int32(),
        ),
    }
    result_df = spark.createDataFrame(pa.table(lines)).select(
        "*", to_cents("unit_price"), line_gross(), line_amount()
    )
    assert [dtype for _, dtype in result_df.dtypes[-2:]] == ["decimal(38,4)"] * 2
    with localcontext(prec=50):
        for price, discount, quantity, cents, gross, amount in result_df.collect():
            assert cents == round_to_cents(price)
            if None in (cents, round_to_cents(discount), quantity):
                assert gross is amount is None
            else:
                assert (gross, amount) == (
                    cents * quantity,
                    cents * quantity * (1 - round_to_cents(discount)),
                )
