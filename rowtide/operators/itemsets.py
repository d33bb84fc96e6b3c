"""Exact, level-wise frequent itemset mining with a maximum itemset size.

Spark's FP-growth cannot limit itemset size, so three identical large baskets would make it enumerate all of their
subsets. It also collects all frequent items in a single process.

An *occurrence* pairs an itemset with a basket that contains it. The itemset is stored as a sorted `prefix` followed
by its largest `item`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    size,
)

from rowtide.functions.money import coalesce_zero
from rowtide.operators.joins import salted_join, union_all
from rowtide.store.scratch import materialize, materialize_with_max_count

# The self-join that extends itemsets has a high fan-out, so it uses much smaller salt buckets than the default.
_ROWS_PER_BASKET_SLICE = 500

# Above this basket size, looking up candidate itemsets is cheaper than enumerating them.
LARGE_BASKET_ITEMS = 32


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    large_basket_threshold: int = LARGE_BASKET_ITEMS,
) -> DataFrame:
    """Return (items, baskets, lift) for each itemset of 2 to `max_size` items found in at least `min_baskets` baskets.

    `basket_items` has the bigint columns (basket, item). Three optimizations limit the cost and keep results exact:

    * candidates are generated only from two frequent itemsets that differ in their last item, and only in baskets
      that contain both;
    * each item is withheld from candidate generation in the `min_baskets` - 1 largest of its large baskets. A
      frequent itemset's smallest basket is never among them, so it still generates the candidate, which is then
      looked up in the withheld baskets;
    * joins on baskets that remain large, and on very frequent itemsets, are salted across many tasks.
    """
    basket_items = materialize(basket_items.distinct())
    basket_sizes, max_basket_size = materialize_with_max_count(
        basket_items.groupBy("basket").count()
    )
    basket_count = basket_sizes.count()
    large_baskets = basket_sizes.filter(col("count") > large_basket_threshold)
    large_basket_rows = salted_join(
        basket_items,
        large_baskets,
        ["basket"],
        ["item"],
        "inner",
        counts=basket_sizes,
        busiest=max_basket_size,
    )
    large_basket_rows = materialize(large_basket_rows)
    items, max_support = materialize_with_max_count(
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .join(
            _largest_baskets_per_item(large_basket_rows, min_baskets - 1),
            "item",
            "left",
        )
        .withColumns(
            {
                "share": col("count") / basket_count,
                "withheld": coalesce("withheld", array()),
            }
        )
    )
    occurrences = salted_join(
        basket_items,
        items,
        ["item"],
        ["basket"],
        "inner",
        counts=items,
        busiest=max_support,
    )
    occurrences = occurrences.filter("NOT array_contains(withheld, basket)")
    occurrences = occurrences.selectExpr(
        "*", "CAST(array() AS array<bigint>) AS prefix", "1D AS prefix_share"
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(materialize(occurrences), max_basket_size)
        frequent, max_support = materialize_with_max_count(
            _filter_by_support(candidates, large_basket_rows, min_baskets)
        )
        levels.append(frequent)
        if not max_support:
            break
        occurrences = salted_join(
            candidates,
            frequent,
            ["prefix", "item"],
            ["basket"],
            "left_semi",
            counts=frequent,
            busiest=max_support,
        )
    return union_all(levels).select(
        array_append("prefix", col("item")).alias("items"),
        col("count").alias("baskets"),
        (col("count") / basket_count / col("share_if_independent")).alias("lift"),
    )


def _largest_baskets_per_item(large_basket_rows: DataFrame, top_n: int) -> DataFrame:
    """Collect the `top_n` largest baskets for each item. Spark applies the rank limit per task before shuffling."""
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("count"), "basket")
    )
    top_baskets = large_basket_rows.withColumn("place", rank).filter(
        col("place") <= top_n
    )
    return top_baskets.groupBy("item").agg(collect_list("basket").alias("withheld"))


def _extend_itemsets(occurrences: DataFrame, max_basket_size: int) -> DataFrame:
    """Self-join occurrences of k-itemsets to generate occurrences of candidate (k + 1)-itemsets."""
    extensions = occurrences.selectExpr(
        "basket",
        "prefix",
        "item AS next_item",
        "withheld AS next_withheld",
        "share AS next_share",
    )
    pairs = salted_join(
        occurrences,
        extensions,
        ["basket", "prefix"],
        ["item"],
        "inner",
        condition=col("item") < col("next_item"),
        busiest=max_basket_size,
        rows_per_slice=_ROWS_PER_BASKET_SLICE,
    )
    return pairs.selectExpr(
        "basket",
        "array_append(prefix, item) AS prefix",
        "next_item AS item",
        "array_union(withheld, next_withheld) AS withheld",
        "next_share AS share",
        "prefix_share * share AS prefix_share",
    )


def _filter_by_support(
    occurrences: DataFrame, large_basket_rows: DataFrame, min_baskets: int
) -> DataFrame:
    """Return the frequent itemsets with their support `count`, including withheld baskets that contain them."""
    candidates = occurrences.groupBy("prefix", "item").agg(
        count("*").alias("seen"),
        F.max("withheld").alias("withheld"),
        expr("max(prefix_share * share) AS share_if_independent"),
    )
    candidates = materialize(
        candidates.filter(col("seen") + size("withheld") >= min_baskets)
    )
    lookups = candidates.selectExpr("prefix", "item", "explode(withheld) AS basket")
    lookups = lookups.selectExpr("*", "explode(array_append(prefix, item)) AS member")
    basket_members = large_basket_rows.selectExpr("basket", "item AS member")
    withheld_support = (
        salted_join(
            lookups,
            basket_members,
            ["basket", "member"],
            ["prefix", "item"],
            "left_semi",
        )
        .groupBy("prefix", "item", "basket")
        .count()
        .filter("count = size(prefix) + 1")
        .groupBy("prefix", "item")
        .agg(count("*").alias("unseen"))
    )
    support = (col("seen") + coalesce_zero("unseen")).alias("count")
    itemset_counts = candidates.join(
        withheld_support, ["prefix", "item"], "left"
    ).select("prefix", "item", support, "share_if_independent")
    return itemset_counts.filter(col("count") >= min_baskets)
