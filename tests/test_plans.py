"""Tests for physical plan properties that affect scalability but are not visible in job output."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from rowtide import ORDERS, PRODUCTS, Settings, Shop
from rowtide.jobs import BATCH, discover_jobs
from rowtide.operators.joins import ROWS_PER_SLICE
from rowtide.plans import maintenance, privacy, reports, states
from rowtide.sources.topics import ParquetTopics
from rowtide.store.collection import Collection
from rowtide.streaming.documents import stream_order_documents
from tests.comparison import assert_same
from tests.shop_data import ShopData

JOBS = discover_jobs(BATCH)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled, so queries are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[+:]- Exchange ", plan))


@pytest.fixture
def writes(monkeypatch) -> dict[str, str]:
    """Capture the executed plan of every Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        df = writer._df.select("*")
        df.collect()
        plans[path] = (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.fixture
def erasure_writes(cluster, unruly, tmp_path, writes) -> dict[str, str]:
    settings = Settings.for_folder(unruly, store=str(tmp_path))
    privacy.erase_customer_data(
        cluster, settings, str(unruly / "orders_later_snapshot.parquet")
    )
    return writes


@pytest.mark.parametrize(
    "name",
    [
        "order_item_text",
        "product_sales",
        "top_products_per_month",
        "orphan_order_details",
        "reconcile_snapshots_with_topics",
        "product_price_periods",
        "replication_lag_hourly",
    ],
)
def test_each_topic_is_parsed_once_and_in_the_jvm(cluster, unruly, capsys, name):
    plan = get_executed_plan(JOBS[name](cluster, unruly), capsys)
    assert set(
        Counter(re.findall(r"FileScan .*/(\w+_topic)\.parquet", plan)).values()
    ) == {1}
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_replay_shuffles_once_after_partial_aggregation(cluster, unruly, capsys):
    plan = get_executed_plan(states.live_orders(cluster, unruly), capsys)
    assert count_shuffles(plan) == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_parsing_repartitions_only_when_configured(cluster, unruly, capsys):
    settings = replace(
        Settings.for_folder(unruly), topics=ParquetTopics(str(unruly), parse_tasks=5)
    )
    assert (
        count_shuffles(get_executed_plan(states.live_orders(cluster, settings), capsys))
        == 2
    )
    assert_same(
        states.live_orders(cluster, settings), states.live_orders(cluster, unruly)
    )


def test_replayed_orders_are_not_reshuffled_for_join_with_lines(
    cluster, unruly, capsys
):
    assert (
        count_shuffles(get_executed_plan(reports.order_totals(cluster, unruly), capsys))
        == 3
    )


def test_scans_prune_unused_columns(cluster, unruly, capsys):
    plan = get_executed_plan(Shop(cluster, unruly).live(PRODUCTS.only("price")), capsys)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "msg_value:binary,log_partition:int,log_offset:bigint",
        "product_id:bigint,price:decimal(10,2)",
    ]


def test_arrival_time_filter_is_pushed_down(cluster, unruly, capsys):
    plan = get_executed_plan(
        Shop(cluster, unruly).changes(ORDERS).filter("log_ts < TIMESTAMP '2025-04-01'"),
        capsys,
    )
    assert re.search(r"PushedFilters: .*LessThan\(log_ts", plan)


def test_compacted_collection_is_read_without_shuffle(
    cluster, unruly, tmp_path, capsys
):
    settings = Settings.for_folder(unruly, store=str(tmp_path), read_from_store=True)
    maintenance.compact_collections(cluster, settings)
    assert (
        count_shuffles(get_executed_plan(states.live_orders(cluster, settings), capsys))
        == 0
    )


def test_erasure_range_partitions_quarantine_but_not_archive(erasure_writes):
    def get_range_partition_flags(table):
        return [
            "rangepartitioning" in plan
            for path, plan in erasure_writes.items()
            if f"/{table}/orders/" in path
        ]

    assert get_range_partition_flags("raw") == [False, False]
    assert get_range_partition_flags("quarantine") == [True, True]


def test_erasure_parses_archive_once(erasure_writes):
    assert (
        sum(
            "/raw/orders/" in plan and "from_json" in plan
            for plan in erasure_writes.values()
        )
        == 1
    )


def test_erasure_scans_orders_once_with_skewed_phone_key(cluster, tmp_path, writes):
    # The phone numbers are synthetic.
    orders = [
        {"order_id": key, "phone": "0111" if key else "0222"}
        for key in range(ROWS_PER_SLICE + 2)
    ]
    settings = Settings.for_folder(
        ShopData({ORDERS: orders}).write(tmp_path / "shop"),
        store=str(tmp_path / "store"),
    )
    privacy.erase_customer_data(
        cluster,
        settings,
        Shop(cluster, settings).snapshot(ORDERS).filter("phone != '0222'"),
    )
    (plan,) = [plan for path, plan in writes.items() if "/erasures/" in path]
    assert len(re.findall("FileScan .*/collections/orders/", plan)) == 1
    assert [
        row._id for row in Shop(cluster, settings).collection(ORDERS).rows().collect()
    ] == [0]


def test_parsed_document_batch_is_cached_after_first_write(
    cluster, unruly, monkeypatch
):
    cache_hits, original_apply = [], Collection.apply

    def spy_apply(collection, changes, version):
        batch = changes._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        cache_hits.append(batch.cacheBuilder().isCachedColumnBuffersLoaded())
        original_apply(collection, changes, version)

    monkeypatch.setattr(Collection, "apply", spy_apply)
    stream_order_documents(cluster, unruly)
    assert cache_hits == [False, True, True]


def test_document_indexes_are_built_without_merging_full_line_records(
    cluster, unruly, writes
):
    stream_order_documents(cluster, unruly)
    plans = [
        plan
        for path, plan in writes.items()
        if re.search("/(lines_by_order|orders_by_product)/", path)
    ]
    assert [count_shuffles(plan) for plan in plans] == [2, 2]
    assert not any("unit_price" in plan for plan in plans)
