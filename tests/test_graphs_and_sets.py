from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import prod
from random import Random

import pytest

from rowtide.operators.components import connected_components
from rowtide.operators.itemsets import find_frequent_itemsets


def test_connected_components_of_chain_star_cycle_and_self_loop(spark):
    chain = list(range(300))
    star = list(range(1000, 1200))
    cycle = [2000, 2001, 2002]
    edges = [
        *pairwise(chain),
        *[(star[-1], node) for node in star],
        *pairwise(cycle * 2),
        (3000, 3000),
    ]
    edges_df = spark.createDataFrame(edges, "a int, b int")
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain,
        star,
        cycle,
        [3000],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows, "basket long, item long")


@pytest.mark.parametrize(
    "min_baskets, large_basket_items", [(1, 4), (3, 0), (3, 4), (3, 32)]
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, min_baskets, large_basket_items
):
    rng = Random(5)
    baskets = [
        rng.choices(range(14), k=rng.choice([1, 2, 3, 5, 8])) for _ in range(60)
    ] + [list(range(12))]
    counts = Counter(
        s
        for items in baskets
        for size in (1, 2, 3, 4)
        for s in combinations(sorted(set(items)), size)
    )
    expected = {
        items: count
        for items, count in counts.items()
        if len(items) > 1 and count >= min_baskets
    }
    actual = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), min_baskets, 4, large_basket_items
    ).collect()
    assert sorted((tuple(row["items"]), row.baskets) for row in actual) == sorted(
        expected.items()
    )
    for items, count, lift in actual:
        assert lift == pytest.approx(
            count / len(baskets) / prod(counts[item,] / len(baskets) for item in items)
        )


def test_large_baskets_count_toward_support_without_subset_enumeration(spark):
    all_items = list(range(30_000))
    baskets = [all_items, all_items, [5, 6, 29_999], *[[item] for item in all_items]]
    actual = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), min_baskets=3, max_size=4
    ).select("items", "baskets")
    assert sorted(actual.collect()) == [
        ([5, 6], 3),
        ([5, 6, 29_999], 3),
        ([5, 29_999], 3),
        ([6, 29_999], 3),
    ]


def test_many_large_baskets_yield_only_itemsets_with_min_support(spark):
    # Adjacent large baskets overlap by half, and each item also has a single-item basket, so all items are frequent.
    # Enumerating the item pairs of all 80 large baskets would produce 1.4 billion rows.
    items = spark.range(240_000)
    basket_items = items.selectExpr(
        "stack(3, id div 3000, (id div 3000 + 1) % 80, -1 - id) AS basket", "id AS item"
    )
    shared = spark.range(70, 80, 4).selectExpr(
        "id AS basket", "explode(array(-1L, -2L)) AS item"
    )
    actual = find_frequent_itemsets(
        basket_items.union(shared), min_baskets=3, max_size=4
    ).select("items", "baskets")
    assert actual.collect() == [([-2, -1], 3)]
