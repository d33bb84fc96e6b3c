"""Test every batch job that has an exact result against its SQL definition."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, isnull

from rowtide import LINES, ORDERS, PRODUCTS, TABLES, Rules, Settings, Shop
from rowtide.definitions import list_sql_jobs, load_sql_definition
from rowtide.jobs import BATCH, STREAMING, discover_jobs
from rowtide.operators.envelopes import changes, decode
from rowtide.operators.replay import get_live_rows
from rowtide.plans import (
    delivery,
    history,
    loading,
    maintenance,
    messages,
    monitoring,
    reports,
    states,
)
from rowtide.sources.snapshots import SNAPSHOT_TIMES, ParquetSnapshots
from rowtide.sources.topics import ParquetTopics
from rowtide.streaming.feeds import decode_topics
from tests.comparison import assert_same, assert_same_on_all, run_sql
from tests.shop_data import ShopData, envelope, make_message, make_adversarial_shop

JOBS = discover_jobs(BATCH)
# The two jobs that have no default date are compared with their SQL definitions in `test_upkeep`.
DEFINED_JOBS = [
    name
    for name in list_sql_jobs(BATCH)
    if name not in ("purge_soft_deleted", "resync_from_snapshot")
]


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(spark, sample, unruly, empty, side_by_side, name):
    def check(name):
        definition = load_sql_definition(BATCH, name)
        assert run_sql(unruly, definition).num_rows
        assert_same_on_all(
            [sample, unruly, empty], partial(JOBS[name], spark), definition
        )

    side_by_side(check)


@pytest.fixture(scope="module")
def decoded_store(spark, unruly, tmp_path_factory) -> str:
    store = str(tmp_path_factory.mktemp("decoded"))
    decode_topics(
        spark,
        Settings(
            ParquetSnapshots(str(unruly)),
            ParquetTopics(str(unruly), files_per_batch=1),
            store,
        ),
    )
    return store


@pytest.mark.parametrize(
    "name",
    [
        "apply_orders_by_lsn",
        "archive_line_changes",
        "line_price_at_sale",
        "order_version_history",
        "products_as_of",
        "reconcile_snapshots_with_topics",
        "source_transactions",
        "tombstone_audit",
        "validate_change_constraints",
        "orphan_order_details",
    ],
)
def test_job_can_read_decoded_log_instead_of_topics(
    spark, unruly, empty, decoded_store, side_by_side, name
):
    settings = Settings(
        ParquetSnapshots(str(unruly)),
        ParquetTopics(str(empty)),
        decoded_store,
        read_decoded=True,
    )

    def check(name):
        assert_same(
            JOBS[name](spark, settings),
            run_sql(unruly, load_sql_definition(BATCH, name)),
        )
        with pytest.raises(FileNotFoundError):
            JOBS[name](spark, replace(settings, store=str(empty)))

    side_by_side(check)


def test_first_load_overwrites_existing_collections(spark, sample, unruly, tmp_path):
    for spec in TABLES:
        Shop(spark, Settings.for_folder(sample, store=str(tmp_path))).built(spec)
    settings = Settings.for_folder(unruly, store=str(tmp_path))
    assert_same(
        loading.first_load(spark, settings),
        run_sql(unruly, load_sql_definition(BATCH, "first_load")),
    )
    assert maintenance.superseded_folders(spark, settings).count() == 3


def test_rearchiving_a_day_overwrites_only_its_partition(spark, unruly, tmp_path):
    settings = Settings.for_folder(unruly, store=str(tmp_path))
    full_archive = loading.archive_line_changes(spark, settings).toArrow()
    files_before = set(tmp_path.rglob("*.parquet"))
    assert_same(
        loading.archive_line_changes(spark, settings, "2025-04-01", "2025-04-01"),
        full_archive,
    )
    assert {
        file.parent.name for file in files_before ^ set(tmp_path.rglob("*.parquet"))
    } == {"log_date=2025-04-01"}


def test_reports_can_read_stored_collections(spark, unruly, empty, tmp_path):
    settings = Settings.for_folder(empty, store=str(tmp_path), read_from_store=True)
    with pytest.raises(FileNotFoundError):
        reports.product_sales(spark, settings)
    maintenance.compact_collections(
        spark, Settings.for_folder(unruly, store=str(tmp_path))
    )
    assert_same(
        reports.product_sales(spark, settings),
        run_sql(unruly, load_sql_definition(BATCH, "product_sales")),
    )


def test_consistent_totals_replay_no_changes_when_one_topic_is_empty(spark, tmp_path):
    shop = make_adversarial_shop()
    shop.topics[LINES] = []
    totals = states.consistent_order_totals(spark, shop.write(tmp_path)).toArrow()
    assert totals["cut_lsn"].null_count == totals.num_rows > 0
    assert_same(
        totals, run_sql(tmp_path, load_sql_definition(BATCH, "consistent_order_totals"))
    )


def test_purge_is_idempotent(spark, unruly, tmp_path):
    settings = Settings.for_folder(unruly, store=str(tmp_path))
    retained_rows = (
        maintenance.purge_soft_deleted(spark, settings, "2025-05-01")
        .filter("NOT purged")
        .toArrow()
    )
    assert maintenance.superseded_folders(spark, settings).isEmpty()
    assert_same(
        maintenance.purge_soft_deleted(spark, settings, "2025-05-01"), retained_rows
    )


def test_redrive_is_idempotent_and_keeps_invalid_messages_quarantined(
    spark, unruly, tmp_path
):
    settings = Settings.for_folder(unruly, store=str(tmp_path))
    products = maintenance.redrive_dead_letters(spark, settings).toArrow()
    assert_same(maintenance.redrive_dead_letters(spark, settings), products)
    quarantine = Shop(spark, settings).quarantine(PRODUCTS)
    num_quarantined = quarantine.held().count()
    num_released = quarantine.released().count()
    rejected = run_sql(unruly, load_sql_definition(STREAMING, "dead_letter_messages"))[
        "collection"
    ].to_pylist()
    assert (
        num_quarantined
        and num_released
        and num_quarantined + num_released == rejected.count("products")
    )


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(lenient=True, by_lsn=True, keep_unsent=True)]
)
@pytest.mark.parametrize(
    "job", [maintenance.resync_from_snapshot, maintenance.repair_lost_deletes]
)
def test_repairs_are_persisted_and_not_reported_again(
    spark, unruly, tmp_path, side_by_side, job, rules
):
    def check(job, rules):
        settings = Settings.for_folder(
            unruly, store=str(tmp_path / job.__name__), rules=rules
        )
        extra_args = [SNAPSHOT_TIMES] if job is maintenance.resync_from_snapshot else []
        assert not job(spark, settings, *extra_args).isEmpty()
        assert job(spark, settings, *extra_args).isEmpty()

    side_by_side(check)


def test_topic_compaction_preserves_replayed_rows_and_is_idempotent(
    spark, unruly, tmp_path
):
    compacted_df = maintenance.compact_topic_archive(spark, unruly)
    compacted_df.write.parquet(str(tmp_path / "products_topic.parquet"))
    compacted_settings = Settings(
        ParquetSnapshots(str(unruly)), ParquetTopics(str(tmp_path))
    )
    assert_same(
        Shop(spark, compacted_settings).current(PRODUCTS),
        Shop(spark, unruly).current(PRODUCTS),
    )
    assert_same(
        maintenance.compact_topic_archive(spark, compacted_settings), compacted_df
    )


@pytest.mark.parametrize("op", ["r", "c"])
@pytest.mark.parametrize("shop", ["sample", "unruly"])
def test_snapshots_round_trip_through_messages(spark, request, shop, op):
    folder = request.getfixturevalue(shop)
    df = messages.snapshots_as_messages(spark, folder, op)
    assert (
        df.count()
        == df.select("topic", "log_partition", "log_offset").distinct().count()
    )
    for spec in TABLES:
        decoded = changes(
            decode(df.filter(col("topic") == f"ecommerce.public.{spec.name}"), spec),
            with_reads=True,
        )
        assert_same(
            decoded.filter(col("op") == op).select("image.*"),
            Shop(spark, folder).snapshot(spec),
        )


def test_decode_envelopes_supports_any_table(spark, unruly):
    decoded = messages.decode_envelopes(spark, unruly, "order_details").filter(
        "op IN ('c', 'u')"
    )
    archived = loading.archive_line_changes(spark, unruly).filter(
        "cdc_changed != 'deleted'"
    )
    assert_same(
        decoded.filter("after.order_detail_id IS NOT NULL").select(
            "log_partition", "log_offset", "after.*", "lsn"
        ),
        archived.select("log_partition", "log_offset", *LINES.columns, "lsn"),
    )


def test_latest_versions_match_replayed_rows(spark, unruly):
    latest = history.version_history(spark, unruly, LINES.name).filter(
        "is_latest AND NOT cdc_changed <=> 'deleted'"
    )
    assert_same(
        latest.select(*LINES.columns),
        get_live_rows(Shop(spark, unruly).changes(LINES, with_reads=True), LINES),
    )


def test_rows_as_of_matches_snapshot_before_first_change(spark, unruly):
    restored = states.rows_as_of(spark, unruly, "orders", ["2024-01-01"])
    assert_same(restored.select(*ORDERS.columns), Shop(spark, unruly).snapshot(ORDERS))


def test_audit_detects_unmatched_deletes_and_tombstones_anywhere_in_history(
    spark, tmp_path
):
    ops_by_key = {
        1: "cd-",
        2: "cd",
        3: "cu-",
        4: "-",
        5: "cd-c",
        6: "cdd--",
        7: "c-c",
        8: "cdc",
        9: "c--cdc",
    }
    log = [(key, op) for key, ops in ops_by_key.items() for op in ops]
    topic = [
        make_message(
            offset,
            None if op == "-" else envelope(op, {"order_id": key}),
            key={"order_id": key},
        )
        for offset, (key, op) in enumerate(log)
    ]
    audit_df = delivery.tombstone_audit(
        spark, ShopData(topics={ORDERS: topic}).write(tmp_path)
    )
    expected = [(key, "lost_delete") for key in (3, 4, 7, 9)] + [
        (key, "lost_tombstone") for key in (2, 8, 9)
    ]
    assert sorted(audit_df.select("_id", "problem").collect()) == sorted(expected)


def test_reports_ongoing_silence_when_one_topic_stalls(spark, tmp_path):
    def make_topic(*minutes):
        return [
            make_message(
                minute, None, at=datetime(2025, 4, 2) + timedelta(minutes=minute)
            )
            for minute in minutes
        ]

    topics = {
        ORDERS: make_topic(0, 10),
        PRODUCTS: make_topic(0, 31, 60),
        LINES: make_topic(0, 30),
    }
    silences_df = monitoring.topic_silences(
        spark, ShopData(topics=topics).write(tmp_path)
    )
    silences = silences_df.select(
        "collection", isnull("resumed_at"), "seconds"
    ).collect()
    assert sorted(silences) == [("orders", True, 50 * 60), ("products", False, 31 * 60)]


def test_net_changes_rejects_reversed_time_range(spark, empty):
    with pytest.raises(ValueError, match="lies after"):
        states.order_net_changes(
            spark, empty, since="2025-04-01T00:00-05:00", until="2025-04-01T03:00"
        )
