"""Market basket analysis, demand forecasting and order cancellation prediction."""

from __future__ import annotations

from itertools import compress
from math import pi
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    sin,
    try_divide,
    unix_micros,
    weekday,
    when,
)

from rowtide.functions.contacts import valid_phone
from rowtide.functions.money import coalesce_zero
from rowtide.functions.times import DAY, timestamp_literal, utc_date
from rowtide.operators.itemsets import find_frequent_itemsets
from rowtide.operators.totals import join_order_lines, with_line_totals
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.scratch import materialize_with_metrics
from rowtide.tables import LINES, ORDERS

TERMINAL_STATUSES = ("cancelled", "shipped", "delivered")

# Exponential decay factor applied to a sale's weight for each week of age.
_WEEKLY_DECAY = 0.85
# Baseline weekly volume is the median of this many recent weeks, so a single promotion does not skew it.
_LEVEL_WEEKS = 4
# Prior weight, in order lines, for smoothing a product's units per line towards the shop average.
_PRIOR_LINES = 20
# Frequencies, in cycles per day, of the Fourier terms that encode time of day in the cancellation model.
_DAILY_CYCLES = (1, 2, 3)


def frequent_product_sets(
    spark: SparkSession, setup: Setup, min_baskets: int = 3, max_size: int = 4
) -> DataFrame:
    """Find sets of products that are frequently bought together, with their lift."""
    shop = Shop(spark, setup)
    lines = join_order_lines(
        shop.live(ORDERS.only()), shop.live(LINES.only("order_id", "product_id"))
    )
    basket_items = lines.selectExpr("order_id AS basket", "product_id AS item").filter(
        isnotnull("item")
    )
    return find_frequent_itemsets(
        basket_items, min_baskets, max_size
    ).withColumnRenamed("items", "product_ids")


def forecast_product_demand(
    spark: SparkSession, setup: Setup, first_week: str = "2025-05-12", weeks: int = 2
) -> DataFrame:
    """Forecast weekly units per product starting at `first_week`, using only orders dated before it.

    Most products sell too rarely to model as individual time series, so the forecast is top-down: the shop's recent
    weekly volume is allocated by each product's recency-weighted sales frequency and average quantity.
    """
    shop = Shop(spark, setup)
    start_date = lit(first_week).cast("date")
    orders = shop.live(ORDERS.only("order_date")).filter(
        col("order_date") < timestamp_literal(first_week)
    )
    lines = shop.live(LINES.only("order_id", "product_id", "quantity"))
    sales = join_order_lines(orders, lines.filter(isnotnull("product_id")))
    weeks_ago = floor((datediff(start_date, utc_date("order_date")) - 1) / 7)
    weekly_units = {
        f"units_{age}": F.sum(when(weeks_ago == age, col("quantity")))
        for age in range(_LEVEL_WEEKS)
    }
    aggregations = {
        "lines": count("*"),
        "units": coalesce_zero(F.sum("quantity")),
        **weekly_units,
    }
    products, metrics = materialize_with_metrics(
        sales.groupBy("product_id").agg(
            F.sum(F.pow(lit(_WEEKLY_DECAY), weeks_ago).cast("decimal(8,7)"))
            .cast("double")
            .alias("rate"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        ),
        **{name: coalesce_zero(F.sum(name)) for name in aggregations},
    )
    weekly_volume = max(median(metrics[name] for name in weekly_units), 0)
    avg_quantity = metrics["units"] / max(metrics["lines"], 1)
    smoothed_quantity = (col("units") + _PRIOR_LINES * avg_quantity) / (
        col("lines") + _PRIOR_LINES
    )
    # Down-weight products with only one or two sales, which most likely sell nothing in a given week.
    shrinkage = col("rate") / (col("rate") + 1)
    # Decimal sums are order-independent, which keeps the forecast deterministic.
    weight = (col("rate") * shrinkage * greatest(smoothed_quantity, lit(0.0))).cast(
        "decimal(28,8)"
    )
    total_weight = float(products.agg(F.sum(weight)).first()[0] or 1)
    return products.select(
        "product_id",
        explode(
            array(*[date_add(start_date, 7 * week) for week in range(weeks)])
        ).alias("week_start"),
        (weight.cast("double") * (weekly_volume / total_weight)).alias(
            "forecast_units"
        ),
    )


def predict_order_cancellation(
    spark: SparkSession, setup: Setup, since: str = "2025-05-01"
) -> DataFrame:
    """Predict the cancellation probability of each live order dated `since` or later.

    A logistic regression is trained on earlier orders with a terminal status. Features cover order size, discount,
    time of day and week, and completeness of the contact fields.
    """
    shop = Shop(spark, setup)
    is_new = col("order_date") >= timestamp_literal(since)
    orders = shop.live(ORDERS.only("address", "phone", "order_date", "status"))
    eligible_orders = orders.filter(
        is_new | (~is_new & col("status").isin(*TERMINAL_STATUSES))
    )
    label = when(~is_new, (col("status") == "cancelled").cast("double")).alias("label")
    features = _build_risk_features()
    training_values = [when(isnotnull("label"), col(name)) for name in features]
    examples, metrics = materialize_with_metrics(
        with_line_totals(eligible_orders, shop.live(LINES))
        .withColumns(features)
        .select("order_id", *features, label),
        finished=count("label"),
        cancelled=count_if(col("label") == 1),
        varies=array(*[F.min(value) < F.max(value) for value in training_values]),
    )
    # Drop constant features: they are uninformative and would make the regression's equations singular.
    feature_cols = list(compress(features, metrics["varies"]))
    if feature_cols and 0 < metrics["cancelled"] < metrics["finished"]:
        probability = _fit_logistic_regression(
            examples.filter(isnotnull("label")),
            feature_cols,
            penalty=1 / metrics["finished"],
        )
    else:
        probability = lit((metrics["cancelled"] + 1) / (metrics["finished"] + 2))
    return examples.filter(isnull("label")).select(
        "order_id", probability.alias("cancel_probability")
    )


def _build_risk_features() -> dict[str, Column]:
    """Build finite numeric features from the data available when an order is placed."""
    sizes = {
        name: greatest(col(name).cast("double"), lit(0.0))
        for name in ("amount", "units", "line_count")
    }
    paid_share = try_divide(col("amount").cast("double"), "gross")
    time_of_day = pmod(unix_micros("order_date"), lit(DAY)) * (2 * pi / DAY)
    flags = {
        "is_empty": col("line_count") == 0,
        "on_weekend": weekday(utc_date("order_date")) >= 5,
        "phone_unknown": valid_phone().isNull(),
        "phone_blank": coalesce("phone", lit("")) == "",
        "no_house_number": ~coalesce("address", lit("")).rlike("[0-9]"),
    }
    return {
        **{f"log_{name}": log1p(size) for name, size in sizes.items()},
        "paid_share": least(greatest(paid_share, lit(0.0)), lit(1.0)),
        **{
            f"daily_sin_{cycles}": sin(time_of_day * cycles) for cycles in _DAILY_CYCLES
        },
        **{
            f"daily_cos_{cycles}": cos(time_of_day * cycles) for cycles in _DAILY_CYCLES
        },
        **{name: flag.cast("double") for name, flag in flags.items()},
    }


def _fit_logistic_regression(
    training_df: DataFrame, feature_cols: list[str], penalty: float
) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over `feature_cols`.

    With so few features, iteratively reweighted least squares takes a few passes where gradient methods take dozens.
    Coefficients are rounded because their last digits depend on task completion order.
    """
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, tol=1e-4
    )
    model = regression.fit(
        training_df.select(
            array_to_vector(array(*feature_cols)).alias("features"), "label"
        )
    )
    terms = [
        col(name) * round(float(weight), 6)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 6)))))
