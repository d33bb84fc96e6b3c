"""Tests for the ML jobs: accuracy on a time-based holdout, and valid output on tiny and edge-case datasets."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pytest

from rowtide import LINES, ORDERS
from rowtide.definitions import with_shared_ctes
from rowtide.plans.customers import customer_segments, recommend_products
from rowtide.plans.demand import forecast_product_demand, predict_order_cancellation
from tests.comparison import assert_same, run_sql
from tests.shop_data import ShopData, make_adversarial_shop

MAY = datetime(2025, 5, 1)
WEEKS = [date(2025, 5, 12), date(2025, 5, 19)]


@pytest.fixture
def large(test_data):
    return test_data / "sf0.1"


@pytest.fixture
def single_order(tmp_path):
    order = dict(
        zip(ORDERS.columns, [1, "An", "1 Elm", "01", datetime(2025, 4, 1), "shipped"])
    )
    line = dict(zip(LINES.columns, [1, 1, 1, 2.0, -1, 0.0]))
    return ShopData(
        {ORDERS: [order, order | {"order_id": 2, "order_date": MAY}], LINES: [line]}
    ).write(tmp_path)


@pytest.fixture(params=["large", "unruly", "single_order", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def select(folder, query: str):
    return run_sql(folder, with_shared_ctes(query))


def test_cancellation_model_meets_holdout_auc_and_calibration_thresholds(
    spark, folder, large
):
    holdout = select(
        folder,
        "SELECT order_id, status FROM live_orders WHERE order_date >= '2025-05-01'",
    ).to_pandas()
    predictions = predict_order_cancellation(spark, folder).toArrow().to_pandas()
    assert sorted(predictions.order_id) == sorted(holdout.order_id)
    assert predictions.cancel_probability.between(0, 1).all()
    if folder == large:
        labelled = predictions.merge(
            holdout[holdout.status.isin(["cancelled", "shipped", "delivered"])]
        )
        is_cancelled = labelled.status == "cancelled"
        ranks = labelled.cancel_probability.rank()
        roc_auc = (ranks[is_cancelled].mean() - (is_cancelled.sum() + 1) / 2) / (
            ~is_cancelled
        ).sum()
        assert roc_auc >= 0.65
        assert labelled.cancel_probability.mean() == pytest.approx(
            is_cancelled.mean(), abs=0.03
        )


def test_holdout_labels_do_not_leak_into_cancellation_model(spark, tmp_path):
    results = []
    for status in ("cancelled", "shipped"):
        shop = ShopData(make_adversarial_shop().snapshots)
        for index, order in enumerate(shop.snapshots[ORDERS]):
            outcome = "cancelled" if index % 3 == 0 else "delivered"
            order["order_date"], order["status"] = (
                (MAY, status) if index % 2 else (datetime(2025, 4, 1), outcome)
            )
        results.append(
            predict_order_cancellation(spark, shop.write(tmp_path / status)).toArrow()
        )
    assert len(results[0]["cancel_probability"].unique()) > 1
    assert_same(*results)


def test_demand_forecast_beats_naive_baseline(spark, folder, large):
    sales = select(
        folder,
        """SELECT product_id, date_trunc('week', order_date)::DATE AS week, coalesce(sum(quantity), 0)::BIGINT AS units
           FROM live_lines JOIN live_orders USING (order_id)
           WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )
    demand = Counter(
        {(row["product_id"], row["week"]): row["units"] for row in sales.to_pylist()}
    )
    products = sorted({product for product, week in demand if week < WEEKS[0]})
    rows = sorted(forecast_product_demand(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (product, week) for product in products for week in WEEKS
    ]
    forecast = np.array([row.forecast_units for row in rows], dtype=float)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if folder == large:
        actuals = np.array([demand[row[:2]] for row in rows])
        naive_forecast = np.array(
            [demand[row.product_id, date(2025, 5, 5)] for row in rows]
        )
        assert (
            np.abs(forecast - actuals).mean() < np.abs(naive_forecast - actuals).mean()
        )
        assert forecast.sum() == pytest.approx(actuals.sum(), rel=0.25)


def test_recommendations_are_unseen_complete_diverse_and_predictive(
    spark, folder, large
):
    purchases = select(
        folder,
        """SELECT DISTINCT phone, product_id, order_date >= '2025-05-01' AS later
           FROM live_lines JOIN live_orders USING (order_id)
           WHERE phone NOT IN ('', '9999999999') AND product_id IS NOT NULL AND order_date IS NOT NULL""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in purchases.to_pylist():
        (holdout if row["later"] else train)[row["phone"]].add(row["product_id"])
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    recs = defaultdict(list)
    for phone, rank, product in sorted(recommend_products(spark, folder).collect()):
        assert (
            phone in train
            and product in buyer_counts
            and product not in train[phone]
            and product not in recs[phone]
        )
        recs[phone].append(product)
        assert rank == len(recs[phone])
    assert all(
        len(recs[phone]) == min(10, len(buyer_counts) - len(products))
        for phone, products in train.items()
    )
    if folder == large:
        by_popularity = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            phone: islice(filterfalse(seen.__contains__, by_popularity), 10)
            for phone, seen in train.items()
        }

        def count_hits(recs_by_phone):
            return sum(
                len(holdout[phone].intersection(products))
                for phone, products in recs_by_phone.items()
            )

        assert len(set().union(*recs.values())) >= 100
        assert count_hits(recs) >= 0.7 * count_hits(baseline)


def test_segments_are_compact_clusters_of_exact_rfm_profiles(spark, folder, large):
    profiles = select(
        folder,
        """SELECT phone, (max(max(order_date)::DATE) OVER () - max(order_date)::DATE)::INTEGER AS recency_days,
                  count(*) AS order_count, round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 2) AS spent
           FROM live_orders LEFT JOIN order_sums USING (order_id)
           WHERE phone NOT IN ('', '9999999999') AND order_date IS NOT NULL GROUP BY phone""",
    )
    result = customer_segments(spark, folder).toArrow()
    assert_same(result.drop_columns("segment"), profiles)
    segments = result["segment"].to_numpy()
    assert set(segments) <= set(range(5))
    if folder == large:
        log_rfm = np.log1p(
            result.select(["recency_days", "order_count", "spent"])
            .to_pandas()
            .astype(float)
            .clip(lower=0)
        )
        features = ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).to_numpy()
        centroids = pd.DataFrame(features).groupby(segments).mean().to_numpy()
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert len(centroids) == 5
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(features)), segments].sum()
            <= 0.4 * (features**2).sum()
        )


@pytest.mark.parametrize(
    "job", [predict_order_cancellation, forecast_product_demand, recommend_products]
)
def test_results_are_independent_of_partitioning(spark, sample, side_by_side, job):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    side_by_side(
        lambda job: assert_same(job(spark, sample), job(other_session, sample))
    )
