"""Tests comparing block-wise window operations with plain loops, for block sizes from one row to all rows of a key."""

from itertools import accumulate, groupby
from random import Random

import pytest

from rowtide.operators.sequences import KeyedWindow, value_at_rank, compute_value_ranks

_rng = Random(3)
HISTORIES = {
    key: [
        (position, _rng.choice([None, None, 1, 1, 1, 2]), _rng.randrange(100))
        for position in sorted(_rng.sample(range(-80, 160), size))
    ]
    for key, size in enumerate([200, 60, 25, 9, 9, 3, 3, 2, 1, 1])
}
HISTORIES[10] = [
    (position, None if position < 20 else 1, position) for position in range(70)
]


@pytest.fixture(scope="module")
def rows(spark):
    values = [(key, *row) for key, history in HISTORIES.items() for row in history]
    Random(4).shuffle(values)
    return spark.createDataFrame(
        values, "key int, at bigint, value int, other int"
    ).cache()


@pytest.fixture(params=[0, 3, 16], ids=lambda bits: f"blocks of {2**bits}")
def order(request):
    return KeyedWindow(["key"], ["at"], block_bits=request.param)


def collect_by_position(df, *columns) -> dict:
    collected = df.selectExpr(*columns).collect()
    assert len({row[:2] for row in collected}) == len(collected)
    return {row[:2]: row[2:] for row in collected}


def test_with_previous(rows, order):
    expected = {
        (key, position): (history[index - 1][1] if index else None,)
        for key, history in HISTORIES.items()
        for index, (position, _, _) in enumerate(history)
    }
    assert (
        collect_by_position(order.with_previous(rows, "value"), "key", "at", "previous")
        == expected
    )


def test_with_running_sum(rows, order):
    expected = {}
    for key, history in HISTORIES.items():
        sums = list(accumulate(other for _, _, other in history))
        expected |= {
            (key, row[0]): (running_sum, sums[-1])
            for row, running_sum in zip(history, sums)
        }
    assert (
        collect_by_position(
            order.with_running_sum(rows, "other"), "key", "at", "running", "total"
        )
        == expected
    )


def test_filled_forward(rows, order):
    expected = {}
    for key, history in HISTORIES.items():
        filled = accumulate(
            (value for _, value, _ in history), lambda acc, value: value or acc
        )
        expected |= {(key, row[0]): (value,) for row, value in zip(history, filled)}
    assert (
        collect_by_position(order.filled_forward(rows, "value"), "key", "at", "value")
        == expected
    )


def test_versions(rows, order):
    expected = {}
    for key, history in HISTORIES.items():
        state, previous, version = None, None, 0
        for (position, value, _), next_row in zip(history, [*history[1:], None]):
            state = value or state
            if state:
                version += 1
                expected[key, position] = (
                    state,
                    version,
                    previous,
                    next_row is None,
                    next_row and next_row[2],
                )
            previous = value
    versions = order.versions(rows, state="value", time="other")
    assert (
        collect_by_position(
            versions,
            "key",
            "at",
            "value",
            "version",
            "previous",
            "is_latest",
            "next_time",
        )
        == expected
    )


def test_runs(rows, order):
    expected = {}
    for key, history in HISTORIES.items():
        runs = [list(run) for _, run in groupby(history, lambda row: row[1])]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            expected[key, run[0][0]] = (
                run[0][1],
                len(run),
                min(row[2] for row in run),
                next_run[0],
            )
    runs = order.runs(rows, "value", keep=["other"], least=["other"])
    assert (
        collect_by_position(
            runs, "key", "first.at", "value", "length", "other", "following"
        )
        == expected
    )


def test_exact_quantiles_over_wide_value_range(rows):
    ranked = compute_value_ranks(
        rows.selectExpr("key", "(other - 50) * value * 9000 AS lag"), ["key"], "lag"
    )
    quantiles = ranked.groupBy("key").agg(
        *[value_at_rank("lag", rank) for rank in ("1", "(total + 1) div 2", "total")]
    )
    lags = {
        key: sorted((other - 50) * value * 9000 for _, value, other in history if value)
        for key, history in HISTORIES.items()
    }
    assert sorted(quantiles.collect()) == [
        (key, v[0], v[(len(v) - 1) // 2], v[-1]) for key, v in lags.items() if v
    ]
