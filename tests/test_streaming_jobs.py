"""Test each streaming job against its SQL definition, along with the streaming query lifecycle."""

import logging
import time
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide import LINES, ORDERS, PRODUCTS, Field, Rules, Settings, Shop, TableSpec
from rowtide.definitions import list_sql_jobs, load_sql_definition, with_shared_ctes
from rowtide.jobs import BATCH, STREAMING, discover_jobs
from rowtide.operators.documents import with_items
from rowtide.plans.messages import classify_messages
from rowtide.sources.snapshots import ParquetSnapshots
from rowtide.sources.topics import ParquetTopics
from rowtide.store import keyed
from rowtide.streaming import alerts, documents, feeds, replication, totals
from tests.comparison import assert_same, assert_same_on_all, run_sql
from tests.shop_data import (
    NUM_CHUNKS,
    ShopData,
    envelope,
    make_message,
    make_message_df,
    make_message_table,
    make_adversarial_shop,
)

JOBS = discover_jobs(STREAMING)
DEFINED_JOBS = list_sql_jobs(STREAMING)


def make_file_per_batch_settings(data_dir: Path, store_dir: Path) -> Settings:
    return Settings(
        ParquetSnapshots(str(data_dir)),
        ParquetTopics(str(data_dir), files_per_batch=1),
        str(store_dir),
    )


def remove_last_batch_commit(store_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(store_dir.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / filename).unlink()


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(spark, sample, unruly, empty, side_by_side, name):
    def check(name):
        assert_same_on_all(
            [sample, unruly, empty],
            partial(JOBS[name], spark),
            load_sql_definition(STREAMING, name),
        )

    side_by_side(check)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_tolerates_out_of_order_batches_crashes_and_compaction(
    spark, tmp_path, monkeypatch, side_by_side, name
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 2)

    def check(name):
        shop = make_adversarial_shop()
        data_dir = tmp_path / name / "shop"
        store_dir = tmp_path / name / "store"
        for chunks in (range(1), range(1, NUM_CHUNKS)):
            expected = run_sql(
                shop.write(data_dir, chunks), load_sql_definition(STREAMING, name)
            )
            assert_same(
                JOBS[name](spark, make_file_per_batch_settings(data_dir, store_dir)),
                expected,
            )
            remove_last_batch_commit(store_dir)
        paths_before_peek = set(store_dir.rglob("*"))
        assert_same(
            JOBS[name](
                spark,
                replace(make_file_per_batch_settings(data_dir, store_dir), peek=True),
            ),
            expected,
        )
        assert set(store_dir.rglob("*")) == paths_before_peek

    side_by_side(check)


@pytest.mark.parametrize(
    "name",
    ["load_then_replicate_all", "stream_order_documents", "stream_status_counts"],
)
def test_peek_on_new_store_loads_no_data(spark, unruly, tmp_path, name):
    assert JOBS[name](
        spark, Settings.for_folder(unruly, store=str(tmp_path), peek=True)
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_batch_report_counts_each_delivery_once_across_restart(spark, tmp_path):
    shop = make_adversarial_shop()
    data_dir = tmp_path / "shop"
    settings = make_file_per_batch_settings(data_dir, tmp_path / "store")
    shop.write(data_dir, range(1))
    first_batches = {
        row.collection: row
        for row in replication.stream_batch_report(spark, settings).collect()
    }
    windows = run_sql(
        data_dir, load_sql_definition(STREAMING, "batch_op_counts")
    ).to_pylist()
    partitions = run_sql(
        data_dir, load_sql_definition(BATCH, "topic_partition_progress")
    ).to_pylist()
    for name, row in first_batches.items():
        for outcome in ("inserted", "updated", "deleted", "skipped"):
            assert row[outcome] == sum(
                window[outcome] for window in windows if window["collection"] == name
            )
        assert row.offsets == sorted(
            (p["log_partition"], p["first_offset"], p["next_offset"] - 1)
            for p in partitions
            if p["collection"] == name
        )
        assert len(row.preview) == 5 and row.duration_ms > 0
    shop.write(data_dir, range(1, NUM_CHUNKS))
    report = replication.stream_batch_report(spark, settings).collect()
    for spec, messages in shop.topics.items():
        batches = [row for row in report if row.collection == spec.name]
        assert sorted(row.batch_id for row in batches) == list(range(NUM_CHUNKS))
        assert sum(row.deliveries for row in batches) == len(messages)


def test_replication_quarantines_rejected_messages(spark, unruly, tmp_path):
    settings = make_file_per_batch_settings(unruly, tmp_path)
    replication.replicate_tables(
        spark, settings, ["orders"], load="never", quarantine=True
    )
    dead_letter_sql = load_sql_definition(STREAMING, "dead_letter_messages")
    expected = run_sql(
        unruly,
        f"SELECT * EXCLUDE (collection) FROM ({dead_letter_sql}) WHERE collection = 'orders'",
    )
    assert_same(Shop(spark, settings).quarantine(ORDERS).held(), expected)


def test_fields_can_be_added_between_runs(spark, tmp_path):
    def make_order_message(offset, op, key):
        return make_message(
            offset,
            envelope(
                op,
                {"order_id": key, "status": "pending", "channel": f"channel {offset}"},
            ),
        )

    data_dir = tmp_path / "shop"
    settings = make_file_per_batch_settings(data_dir, tmp_path / "store")
    # The first chunk contains offsets 0 and 3.
    messages = [
        make_order_message(0, "c", 1),
        make_order_message(1, "c", 2),
        make_order_message(2, "d", 2),
        make_order_message(3, "c", 3),
        make_order_message(4, "u", 3),
    ]
    ShopData(topics={ORDERS: messages}).write(data_dir, range(1))
    replication.replicate_orders(spark, settings)
    ShopData(topics={ORDERS: messages}).write(data_dir, range(1, NUM_CHUNKS))
    orders_df = replication.replicate_orders(
        spark, replace(settings, extra_fields={"orders": {"channel": "string"}})
    )
    assert sorted(
        orders_df.select("_id", "status", "channel", "cdc_changed").collect()
    ) == [
        (1, "pending", None, "inserted"),
        (2, "pending", "channel 1", "deleted"),
        (3, "pending", "channel 4", "updated"),
    ]


def test_stream_failure_stops_all_streams(spark, tmp_path):
    data_dir = make_adversarial_shop().write(tmp_path / "shop")
    (data_dir / "products_topic.parquet" / "0.parquet").write_bytes(
        b"a damaged file, made up for the test"
    )
    with pytest.raises(StreamingQueryException):
        replication.replicate_tables(
            spark,
            Settings.for_folder(data_dir, store=str(tmp_path), drain=False),
            load="never",
        )
    assert not spark.streams.active


@pytest.mark.parametrize("rules", [Rules(by_lsn=True), Rules(lenient=True)])
def test_views_match_collections_with_non_default_rules(
    spark, unruly, tmp_path, side_by_side, rules
):
    def check(rules):
        settings = Settings.for_folder(
            unruly, store=str(tmp_path), rules=rules, read_from_store=True
        )
        replication.load_then_replicate_all(spark, settings)
        shop = Shop(spark, settings)
        status_counts_df = totals.stream_status_counts(spark, settings).select(
            "status", "live_count"
        )
        assert Counter(dict(status_counts_df.collect())) == Counter(
            row.status for row in shop.live(ORDERS).collect()
        )
        sales_df = totals.stream_product_sales(spark, settings).select(
            "product_id", "line_count"
        )
        assert dict(sales_df.collect()) == Counter(
            row.product_id for row in shop.live(LINES).collect()
        )
        documents_df = documents.stream_order_documents(
            spark, settings
        ).withColumnRenamed("_id", "order_id")
        expected_df = with_items(
            shop.current(ORDERS), shop.live(LINES), shop.current(PRODUCTS)
        )
        assert_same(documents_df, expected_df.select(*documents_df.columns))

    side_by_side(check)


def test_documents_handle_reassigned_duplicate_and_incomplete_lines(spark, tmp_path):
    def make_line(line_id, order_id, product_id):
        return {
            "order_detail_id": line_id,
            "order_id": order_id,
            "product_id": product_id,
        }

    def run_and_collect_items():
        rows = documents.stream_order_documents(spark, settings).collect()
        return sorted(
            (
                row._id,
                [(item.order_detail_id, item.product_name) for item in row["items"]],
            )
            for row in rows
        )

    snapshots = {
        ORDERS: [{"order_id": key} for key in (1, 2, 2)],
        PRODUCTS: [{"product_id": 7, "name": "Mug"}, {"product_id": 8, "name": None}],
        LINES: [
            make_line(1, 1, 7),
            make_line(2, 1, 7),
            make_line(3, 1, None),
            make_line(4, None, 7),
            make_line(5, 2, 7),
        ]
        * 2,
    }
    payloads = [
        envelope("u", row)
        for row in (make_line(1, 2, 8), make_line(2, None, 7), make_line(4, 3, 7))
    ]
    payloads += [envelope("d", make_line(5, None, None))]
    data_dir = ShopData(
        snapshots, {LINES: [make_message(*entry) for entry in enumerate(payloads)] * 2}
    ).write(tmp_path / "shop")
    settings = Settings.for_folder(data_dir, store=str(tmp_path / "store"))
    assert run_and_collect_items() == [(1, [(3, None)]), (2, [(1, None)])]

    for spec, rows, product_names in [
        (ORDERS, [{"order_id": 1}, {"order_id": 3}], (None, "Mug")),
        (
            PRODUCTS,
            [{"product_id": 7, "name": "Cup"}, {"product_id": 8, "name": "Pot"}],
            ("Pot", "Cup"),
        ),
    ]:
        updates = [
            make_message(offset, envelope("u", row)) for offset, row in enumerate(rows)
        ]
        pq.write_table(
            make_message_table(updates),
            data_dir / f"{spec.name}_topic.parquet" / "later.parquet",
        )
        assert run_and_collect_items() == [
            (1, [(3, None)]),
            (2, [(1, product_names[0])]),
            (3, [(4, product_names[1])]),
        ]


@pytest.mark.parametrize("spacing", [1, 1500, 9000])
def test_late_stock_updates_split_shift_and_close_alerts(
    spark, tmp_path, side_by_side, spacing
):
    def check(spacing):
        rng = Random(spacing)
        data_dir = tmp_path / f"shop-{spacing}"
        settings = Settings.for_folder(
            data_dir, store=str(tmp_path / f"store-{spacing}")
        )
        updates = [
            make_message(
                offset,
                envelope(
                    "u", {"product_id": key, "stock_quantity": rng.randint(-3, 2)}
                ),
                partition,
            )
            for offset in range(0, 150 * spacing, spacing)
            for partition, key in enumerate(rng.choices([1, 1, 1, 2, 3], k=2))
        ]
        rng.shuffle(updates)
        ShopData().write(data_dir)
        for batch_index, batch in enumerate(
            [updates[:260], updates[260:275], updates[275:290], updates[290:]]
        ):
            pq.write_table(
                make_message_table(batch),
                data_dir / "products_topic.parquet" / f"late-{batch_index}.parquet",
            )
            alerts_df = alerts.stream_stockout_alerts(spark, settings)
            assert_same(
                alerts_df,
                run_sql(
                    data_dir, load_sql_definition(STREAMING, "stream_stockout_alerts")
                ),
            )

    side_by_side(check)


def test_op_counts_include_table_added_between_runs(spark, unruly, tmp_path):
    settings = Settings.for_folder(unruly, store=str(tmp_path), tables=(ORDERS,))
    expected = totals.batch_op_counts(spark, settings).drop("collection").toArrow()
    orders_copy_spec = replace(ORDERS, name="twin", source="orders")
    counts_df = totals.batch_op_counts(
        spark, replace(settings, tables=(ORDERS, orders_copy_spec))
    )
    for name in ("orders", "twin"):
        assert_same(
            counts_df.filter(f"collection = '{name}'").drop("collection"), expected
        )


def test_each_batch_logs_counts_rows_and_deleted_keys(spark, tmp_path, caplog):
    payloads = [
        envelope("c", {"order_id": 1, "status": "pending"}),
        envelope("d", {"order_id": 77}),
    ]
    data_dir = ShopData(
        topics={ORDERS: [make_message(*entry) for entry in enumerate(payloads)]}
    ).write(tmp_path)
    # After a query failure, PySpark's loggers switch the caplog handler to a JSON formatter, which escapes quotes.
    caplog.handler.setFormatter(logging.Formatter())
    with caplog.at_level(logging.INFO, "rowtide"):
        replication.replicate_orders(spark, data_dir)
    for expected in (
        "orders: batch 0",
        "1 inserted, 0 updated, 1 deleted",
        "[77]",
        '"status":"pending"',
    ):
        assert expected in caplog.text


def test_long_running_stream_requires_store(spark, empty):
    with pytest.raises(ValueError, match="needs a store"):
        replication.replicate_orders(spark, Settings.for_folder(empty, drain=False))


def test_upsert_feed_supports_any_table(spark, unruly):
    feed_sql = """SELECT log_partition, log_offset, unnest(image), cdc_changed, cdc_time
                 FROM product_messages WHERE message_class = 'upsert'"""
    assert_same(
        feeds.upsert_feed(spark, unruly, "products"),
        run_sql(unruly, with_shared_ctes(feed_sql)),
    )


def test_custom_table_requires_only_a_table_spec(spark, tmp_path):
    fields = (
        Field("active", "boolean"),
        Field("coupon_id", "int"),
        Field("share", "double"),
    )
    coupons_spec = TableSpec("coupons", "coupon_id", fields)
    snapshot_df = spark.sql(
        "VALUES (true, 1, 0.1D), (true, 2, 0.2D) AS coupons(active, coupon_id, share)"
    )
    snapshot_df.write.parquet(str(tmp_path / "coupons_snapshot.parquet"))
    payloads = [
        envelope("d", {"coupon_id": 1}),
        envelope("c", {"coupon_id": 3, "active": False, "share": 0.3}),
    ]
    topic_df = make_message_df(
        spark, [make_message(offset, value) for offset, value in enumerate(payloads)]
    )
    topic_df.write.parquet(str(tmp_path / "coupons_topic.parquet"))
    settings = Settings.for_folder(tmp_path, tables=(coupons_spec,))
    classified_df = classify_messages(spark, settings).select(
        "collection", "message_class", "_id"
    )
    assert sorted(classified_df.collect()) == [
        ("coupons", "delete", 1),
        ("coupons", "upsert", 3),
    ]
    assert sorted(
        replication.replicate_tables(spark, settings)
        .drop("collection", "cdc_time")
        .collect()
    ) == [
        (1, True, 1, 0.1, "deleted"),
        (2, True, 2, 0.2, None),
        (3, False, 3, 0.3, "inserted"),
    ]
