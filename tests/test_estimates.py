"""Tests comparing the sketch-based jobs with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rowtide.definitions import with_shared_ctes
from rowtide.plans import monitoring
from tests.comparison import run_sql


@pytest.fixture(scope="module", params=["large", "unruly", "empty"])
def folder(request, test_data):
    return (
        test_data / "sf0.1"
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def changes(folder) -> list[dict]:
    return run_sql(
        folder,
        with_shared_ctes("SELECT collection, _id, log_ts, commit_time FROM changes"),
    ).to_pylist()


def test_changed_key_estimates_are_within_five_percent(spark, folder, changes):
    keys = defaultdict(list)
    for change in changes:
        day = change["log_ts"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("total", None)):
            keys[change["collection"], *period].append(change["_id"])
    rows = monitoring.approx_changed_keys(spark, folder).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (*period, len(ids)) for period, ids in keys.items()
    )
    for row in rows:
        assert row.approx_keys == pytest.approx(
            len(set(keys[row[:3]])), rel=0.05, abs=2
        )


def test_lag_quantile_rank_error_is_within_half_a_permille(spark, folder, changes):
    lags = defaultdict(list)
    for change in changes:
        if change["commit_time"]:
            lags[change["collection"]].append(
                (change["log_ts"] - change["commit_time"]) // timedelta(milliseconds=1)
            )
    rows = monitoring.approx_lag_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, p) for name in sorted(lags) for p in (500, 900, 990, 999)
    ]
    for name, permille, count, estimate in rows:
        sorted_lags = sorted(lags[name])
        assert count == len(sorted_lags)
        assert bisect_left(sorted_lags, estimate) <= (permille + 0.5) / 1000 * count + 1
        assert (
            bisect_right(sorted_lags, estimate) >= (permille - 0.5) / 1000 * count - 1
        )


def test_hot_keys_include_all_heavy_hitters_and_exclude_infrequent_keys(
    spark, folder, changes
):
    totals = Counter(change["collection"] for change in changes)
    counts = Counter((change["collection"], change["_id"]) for change in changes)
    rows = monitoring.approx_hot_keys(spark, folder).collect()
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for name, key, estimate, total in rows:
        assert total == totals[name]
        assert counts[name, key] >= 0.0025 * total
        assert abs(estimate - counts[name, key]) <= 0.0025 * total
