"""Test maintenance operations on an active store. All phone numbers and messages are synthetic."""

import logging
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest

from rowtide import ORDERS, TABLES, Settings, Shop, examples
from rowtide.definitions import load_sql_definition
from rowtide.jobs import BATCH
from rowtide.plans import loading, maintenance
from rowtide.plans.privacy import erase_customer_data
from rowtide.plans.states import live_orders
from rowtide.sources.topics import ParquetTopics
from rowtide.streaming.replication import load_then_replicate_all, replicate_tables
from tests.comparison import assert_same, assert_same_on_all, run_sql
from tests.shop_data import ShopData, envelope, make_message


@pytest.fixture
def replicated(spark, unruly, tmp_path) -> Settings:
    settings = Settings.for_folder(unruly, store=str(tmp_path / "store"))
    load_then_replicate_all(spark, settings)
    return settings


@pytest.mark.parametrize(
    "example, name",
    [
        (examples.purge_deleted_before_may, "purge_soft_deleted"),
        (examples.resync_with_later_snapshots, "resync_from_snapshot"),
    ],
)
def test_date_dependent_job_matches_sql_definition(
    spark, sample, unruly, empty, example, name
):
    assert run_sql(unruly, load_sql_definition(BATCH, name)).num_rows
    assert_same_on_all(
        [sample, unruly, empty],
        partial(example, spark),
        load_sql_definition(BATCH, name),
    )


def test_compaction_merges_parts_in_replicated_and_new_stores(
    spark, unruly, replicated, tmp_path
):
    expected = run_sql(unruly, load_sql_definition(BATCH, "compact_collections"))
    for settings in (replicated, replace(replicated, store=str(tmp_path / "new"))):
        assert_same(maintenance.compact_collections(spark, settings), expected)
        for spec in TABLES:
            records = Shop(spark, settings).collection(spec).records
            assert (len(records.parts()), len(records.superseded())) == (1, 2)


def test_maintenance_preserves_existing_readers_and_survives_replay(spark, replicated):
    shop = Shop(spark, replicated)
    orders_df = shop.collection(ORDERS).rows()
    original_orders = orders_df.toArrow()
    maintenance_result = maintenance.maintain_store(
        spark, replicated, deleted_before="2025-05-01"
    ).toArrow()
    assert_same(orders_df.select("*"), original_orders)
    assert shop.collection(ORDERS).rows().count() < original_orders.num_rows
    assert all(len(shop.collection(spec).records.parts()) == 1 for spec in TABLES)
    for spec in TABLES:
        loading.merge_changes(spark, replicated, spec.name)
    assert_same(load_then_replicate_all(spark, replicated), maintenance_result)


def test_reports_read_from_store_include_extra_fields(spark, unruly, empty, tmp_path):
    settings = Settings.for_folder(
        unruly, store=str(tmp_path), extra_fields={"orders": {"channel": "string"}}
    )
    replicate_tables(spark, settings, ["orders"])
    stored_df = live_orders(
        spark, replace(settings, topics=ParquetTopics(str(empty)), read_from_store=True)
    )
    assert not stored_df.filter("channel = 'web'").isEmpty()
    assert_same(stored_df, live_orders(spark, settings))


@pytest.fixture
def two_customers(tmp_path) -> Settings:
    def make_order_message(offset, op, key, phone):
        return make_message(
            offset,
            envelope(op, {"order_id": key, "phone": phone, "address": f"home {key}"}),
        )

    messages = [
        make_order_message(0, "c", 1, "0111"),
        make_order_message(1, "u", 1, "0999"),
        make_order_message(2, "c", 2, "0222"),
        make_order_message(3, "u", 3, "0999"),
    ]
    messages += [make_message(4, b'{"after":{"address":"home 1', key={"order_id": 1})]
    messages += [make_message(5, b"junk", key={"order_id": "1"})]
    snapshot_rows = [
        {"order_id": key, "customer_name": "An", "address": "home 3", "phone": "0111"}
        for key in (3, 4)
    ]
    data_dir = ShopData({ORDERS: snapshot_rows}, {ORDERS: messages}).write(
        tmp_path / "shop"
    )
    return Settings.for_folder(data_dir, store=str(tmp_path / "store"))


def test_erasure_removes_pii_from_all_files_and_survives_replay(
    spark, two_customers, tmp_path
):
    requests_df = spark.sql("VALUES '0111', '0111', NULL AS requests(phone)")
    archive = erase_customer_data(spark, two_customers, requests_df).toArrow()
    assert sorted(
        row["log_offset"] for row in archive.to_pylist() if row["erased"]
    ) == [0, 1, 3, 4]
    store_dump = repr(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in (tmp_path / "store").rglob("*.parquet")
        ]
    )
    assert "home 2" in store_dump and not any(
        pii in store_dump for pii in ("'0111'", '"0111"', "home 1", "home 3")
    )

    assert_same(erase_customer_data(spark, two_customers, requests_df), archive)
    quarantined_df = Shop(spark, two_customers).quarantine(ORDERS).held()
    assert sorted(quarantined_df.select("log_offset", "msg_value").collect()) == [
        (4, None),
        (5, b"junk"),
    ]
    assert [
        row._id
        for row in loading.merge_changes(spark, two_customers, "orders").collect()
    ] == [2]


def test_erasure_archives_duplicate_late_and_malformed_messages_once(spark, tmp_path):
    def make_order_message(offset, key, phone):
        return make_message(offset, envelope("c", {"order_id": key, "phone": phone}))

    initial_messages = [
        make_order_message(1, 1, "0111"),
        make_order_message(3, 2, None),
        make_order_message(5, 3, ""),
        make_order_message(7, None, "0111"),
        make_order_message(9, 4, "0444"),
    ]
    initial_messages += [
        make_message(11, None),
        make_message(13, None, key={"order_id": 1}),
        make_message(15, b"", key={"order_id": 2}),
    ]
    late_messages = [
        make_order_message(2, 1, None),
        make_order_message(4, 5, "0555"),
        make_message(6, b"junk", key={"order_id": 4}),
    ]
    settings = Settings.for_folder(tmp_path / "shop", store=str(tmp_path / "store"))
    for messages, phone, erased_offsets, rejected_offsets in [
        ([], "0111", (), ()),
        (initial_messages, "0111", (1, 13), (7, 15)),
        (initial_messages + late_messages, "0444", (1, 2, 6, 9, 13), (6, 7, 15)),
    ]:
        ShopData(topics={ORDERS: messages * 2}).write(tmp_path / "shop")
        archive_df = erase_customer_data(
            spark, settings, spark.sql(f"VALUES '{phone}', '', NULL AS requests(phone)")
        )
        source_rows = sorted(
            (row["log_offset"], row["msg_key"], row["msg_value"]) for row in messages
        )
        assert sorted(
            archive_df.select("log_offset", "msg_key", "msg_value", "erased").collect()
        ) == [
            (
                offset,
                key,
                None if offset in erased_offsets else value,
                offset in erased_offsets,
            )
            for offset, key, value in source_rows
        ]
        quarantined_df = Shop(spark, settings).quarantine(ORDERS).held().drop("reason")
        assert_same(
            quarantined_df,
            archive_df.filter(archive_df.log_offset.isin(*rejected_offsets)).select(
                *quarantined_df.columns
            ),
        )


def test_erasure_warns_about_superseded_folders(spark, two_customers, caplog):
    replicate_tables(spark, two_customers, ["orders"], quarantine=True)
    with caplog.at_level(logging.WARNING, "rowtide"):
        erase_customer_data(spark, two_customers, spark.sql("SELECT '0111' AS phone"))
    superseded = maintenance.superseded_folders(spark, two_customers).collect()
    assert len(superseded) == 3 and all(
        folder.removeprefix("file:") in caplog.text for (folder,) in superseded
    )
