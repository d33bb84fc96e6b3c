"""Customer identity resolution, segmentation and recommendations, derived from orders that have no customer ID."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    row_number,
    sequence,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from rowtide.functions.contacts import normalized_address, valid_phone
from rowtide.functions.money import rounded_total
from rowtide.functions.times import timestamp_literal, utc_date
from rowtide.operators.components import connected_components
from rowtide.operators.joins import salted_join, union_all
from rowtide.operators.sequences import KeyedWindow
from rowtide.operators.totals import join_order_lines, with_line_totals
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.scratch import (
    materialize,
    materialize_with_max_count,
    materialize_with_metrics,
)
from rowtide.tables import LINES, ORDERS

# Minimum number of customers who must buy two products consecutively for them to form a co-purchase pair.
_MIN_COPURCHASE_CUSTOMERS = 2
# Those customers must also make up this share of the first product's buyers. A purchase has at most two neighbours,
# so a product's co-purchase shares sum to at most 2, which caps it at 20 pairs.
_MIN_COPURCHASE_SHARE = 0.1
# Smoothing term added to a product's buyer count to shrink co-purchase probabilities estimated from small samples.
_PRIOR_BUYERS = 10


def customer_identity_clusters(spark: SparkSession, setup: Setup) -> DataFrame:
    """Cluster live orders into households, linked transitively by shared phone numbers and addresses.

    Graph nodes are phones and addresses rather than orders, so even an address shared by a third of the orders is
    a single node and no order pairs are generated. The cluster ID is the cluster's minimum order ID.
    """
    orders = Shop(spark, setup).live(ORDERS.only("phone", "address"))
    phone = concat(lit("p"), valid_phone())
    address = concat(lit("a"), normalized_address())
    contacts = materialize(
        orders.select("order_id", phone.alias("a"), address.alias("b"))
    )
    components = connected_components(contacts.select("a", "b").dropna().distinct())
    order_nodes = contacts.select("order_id", coalesce("a", "b").alias("node"))
    members = materialize(
        salted_join(order_nodes, components, ["node"], ["order_id"]).select(
            "order_id",
            coalesce("component", "node", col("order_id").cast("string")).alias(
                "household"
            ),
        )
    )
    households, max_size = materialize_with_max_count(
        members.groupBy("household").agg(
            F.min("order_id").alias("cluster_id"), count("*").alias("count")
        )
    )
    clustered = salted_join(
        members,
        households,
        ["household"],
        ["order_id"],
        counts=households,
        busiest=max_size,
    )
    return clustered.selectExpr("order_id", "cluster_id", "count AS cluster_size")


def customer_segments(
    spark: SparkSession, setup: Setup, segments: int = 5
) -> DataFrame:
    """Segment customers with k-means on recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, setup)
    orders = shop.live(ORDERS.only("phone", "order_date")).filter(
        valid_phone().isNotNull() & isnotnull("order_date")
    )
    customers, metrics = materialize_with_metrics(
        with_line_totals(orders, shop.live(LINES))
        .groupBy("phone")
        .agg(
            unix_date(utc_date(F.max("order_date"))).alias("last_day"),
            count("*").alias("order_count"),
            rounded_total(F.sum("amount")).alias("spent"),
        ),
        last_day=F.max("last_day"),
    )
    recency = lit(metrics["last_day"]).cast("int") - col("last_day")
    profiles = customers.select(
        "phone", recency.alias("recency_days"), "order_count", "spent"
    )
    if metrics["last_day"] is None:
        return profiles.withColumn("segment", lit(0))
    features = _standardise_log_features(
        profiles, ["recency_days", "order_count", "spent"]
    )
    features_df = profiles.withColumn("features", array_to_vector(features))
    # Spark's block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=segments, seed=1, maxIter=100, tol=0.01, solver="row", predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def recommend_products(
    spark: SparkSession, setup: Setup, until: str = "2025-05-01", places: int = 10
) -> DataFrame:
    """Recommend up to `places` products that each customer has not bought, based on purchases before `until`.

    A product's score is the higher of its popularity (the share of all customers who bought it) and its best
    co-purchase score (the share who bought it directly before or after one of this customer's products). The
    candidate set scales with the number of purchases, not with customers times products.
    """
    shop = Shop(spark, setup)
    orders = shop.live(ORDERS.only("phone", "order_date"))
    first_purchases = (
        join_order_lines(
            orders.filter(
                valid_phone().isNotNull()
                & (col("order_date") < timestamp_literal(until))
            ),
            shop.live(LINES),
        )
        .filter(isnotnull("product_id"))
        .groupBy("phone", "product_id")
        .agg(F.min("order_detail_id").alias("line"))
    )
    # Line IDs are assigned sequentially, so they order a customer's purchases even within a basket.
    sequenced = KeyedWindow(["phone"], ["line"]).versions(
        first_purchases, state="product_id", time="line"
    )
    purchases, metrics = materialize_with_metrics(
        sequenced.selectExpr("phone", "product_id", "previous", "version AS turn"),
        customers=count_if(col("turn") == 1),
    )
    buyer_counts, max_buyers = materialize_with_max_count(
        purchases.groupBy("product_id").count()
    )
    candidates = [
        _get_popular_candidates(purchases, buyer_counts, metrics["customers"], places),
        _get_copurchase_candidates(purchases, buyer_counts, max_buyers),
        purchases.select("phone", "product_id", lit(True).alias("owned")),
    ]
    rank_window = Window.partitionBy("phone").orderBy(desc("score"), "product_id")
    return (
        union_all(candidates)
        .groupBy("phone", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(isnull("owned"))
        .select("phone", row_number().over(rank_window).alias("place"), "product_id")
        .filter(col("place") <= places)
    )


def _get_popular_candidates(
    purchases: DataFrame, buyer_counts: DataFrame, num_customers: int, places: int
) -> DataFrame:
    """Return the top n + `places` products for a customer with n purchases, so that `places` of them are new."""
    histogram = buyer_counts.groupBy((-col("count")).alias("level")).agg(
        count("*").alias("products")
    )
    cumulative_counts = KeyedWindow([], ["level"]).with_running_sum(
        histogram, "products"
    )
    rank_offsets = cumulative_counts.selectExpr(
        "-level AS count", "running - products AS ahead"
    )
    tie_ranks = KeyedWindow(["count"], ["product_id"]).with_running_sum(
        buyer_counts.withColumn("one", lit(1)), "one"
    )
    # Safe to broadcast: n total purchases yield fewer than sqrt(2n) distinct buyer counts.
    ranked = tie_ranks.join(broadcast(rank_offsets), "count").select(
        (col("ahead") + col("running")).alias("rank"),
        "product_id",
        (col("count") / num_customers).alias("score"),
    )
    # A customer's first purchase generates the ranks up to 1 + `places`; each later purchase adds the next rank.
    last_rank = col("turn") + places
    first_rank = when(col("turn") == 1, 1).otherwise(last_rank)
    customer_ranks = purchases.select(
        "phone", explode(sequence(first_rank, last_rank)).alias("rank")
    )
    return salted_join(
        customer_ranks, ranked, ["rank"], ["phone"], "inner", busiest=num_customers
    ).drop("rank")


def _get_copurchase_candidates(
    purchases: DataFrame, buyer_counts: DataFrame, max_buyers: int
) -> DataFrame:
    """Return the products frequently bought directly before or after each purchased product."""
    pairs = (
        purchases.filter(isnotnull("previous"))
        .selectExpr(
            "stack(2, product_id, previous, previous, product_id) AS (product_id, companion)"
        )
        .groupBy("product_id", "companion")
        .agg(count("*").alias("together"))
        .filter(col("together") >= _MIN_COPURCHASE_CUSTOMERS)
    )
    scores = (
        salted_join(
            pairs,
            buyer_counts,
            ["product_id"],
            ["companion"],
            "inner",
            counts=buyer_counts,
            busiest=max_buyers,
        )
        .select(
            "product_id",
            "companion",
            (col("together") / (col("count") + _PRIOR_BUYERS)).alias("score"),
        )
        .filter(col("score") >= _MIN_COPURCHASE_SHARE)
    )
    candidates = salted_join(
        purchases,
        scores,
        ["product_id"],
        ["phone"],
        "inner",
        counts=buyer_counts,
        busiest=max_buyers,
    )
    return candidates.selectExpr("phone", "companion AS product_id", "score")


def _standardise_log_features(df: DataFrame, feature_cols: list[str]) -> Column:
    """Return an array of ln(1 + x) per feature, each scaled to mean 0 and variance 1, or 0 if it is constant."""
    logs = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in feature_cols
    ]
    stats = df.agg(
        *[struct(avg(log), stddev_pop(log), F.min(log) < F.max(log)) for log in logs]
    ).first()
    scaled = [
        (log - mean) / stddev if varies else lit(0.0)
        for log, (mean, stddev, varies) in zip(logs, stats)
    ]
    return array(*scaled)
