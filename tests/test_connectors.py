"""Test requests to the JDBC, Kafka and MongoDB connectors. No connections are made; hosts and passwords are fake."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter

from rowtide import LINES, ORDERS, Field, Rules, Settings, Shop
from rowtide.plans.maintenance import purge_soft_deleted
from rowtide.plans.states import live_orders
from rowtide.sources.snapshots import JdbcSnapshots, ParquetSnapshots, conform_to_schema
from rowtide.sources.topics import ParquetTopics
from rowtide.store.keyed import KeyedTable
from rowtide.store.mirror import MongoMirror
from rowtide.streaming.replication import replicate_orders, replicate_tables


def intercept(monkeypatch, builder_cls: type, action_name: str, stub) -> list[dict]:
    """Record the format, mode and options passed to a reader or writer, and replace `action_name` with `stub`."""
    requests = []

    def record_options(self, **options):
        vars(self).setdefault("given", {}).update(options)
        return self

    def mock_action(self):
        requests.append(self.given)
        return stub(self)

    monkeypatch.setattr(
        builder_cls, "format", lambda self, name: record_options(self, format=name)
    )
    monkeypatch.setattr(builder_cls, "options", record_options)
    if builder_cls is DataFrameWriter:
        monkeypatch.setattr(
            builder_cls, "mode", lambda self, name: record_options(self, mode=name)
        )
    monkeypatch.setattr(builder_cls, action_name, mock_action)
    return requests


@pytest.mark.parametrize(
    "bounds, partitioned", [("3, 2147483700", True), ("NULL, NULL", False)]
)
def test_jdbc_read_is_partitioned_by_key_range(spark, monkeypatch, bounds, partitioned):
    requests = intercept(
        monkeypatch, DataFrameReader, "load", lambda _: spark.sql(f"SELECT {bounds}")
    )
    database = JdbcSnapshots(
        "jdbc:postgresql://db.example.com/shop",
        partitions=4,
        options={"password": "made-up"},
    )
    database.read(spark, LINES)
    bounds_read, table_read = requests
    assert bounds_read["query"].endswith("FROM public.order_details")
    assert (
        table_read.items()
        >= {
            "format": "jdbc",
            "dbtable": "public.order_details",
            "password": "made-up",
        }.items()
    )
    partitioning = {
        "partitionColumn": "order_detail_id",
        "lowerBound": 3,
        "upperBound": 2147483700,
        "numPartitions": 4,
    }
    assert (table_read.items() >= partitioning.items()) == partitioned


def test_source_types_are_widened_and_ntz_timestamps_are_read_as_utc(spark):
    # This local time falls in a daylight saving gap in the session time zone.
    source = spark.sql(
        "SELECT 7S AS order_id, TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS order_date"
    )
    conformed_df = conform_to_schema(
        source, ORDERS.only("order_date").widened(Field("channel", "string"))
    )
    assert conformed_df.dtypes == [
        ("order_id", "bigint"),
        ("order_date", "timestamp"),
        ("channel", "string"),
    ]
    assert conformed_df.toArrow().to_pylist() == [
        {
            "order_id": 7,
            "order_date": datetime(2025, 3, 9, 2, 30, 0, 1, timezone.utc),
            "channel": None,
        }
    ]
    with pytest.raises(AnalysisException, match="phone"):
        conform_to_schema(source, ORDERS.only("phone"))


def mock_mongo_writes(monkeypatch, documents: dict, failures: list) -> list[dict]:
    """Simulate MongoDB writes against `documents`. Each write raises one of `failures` until none remain."""

    def save(writer):
        if failures:
            raise failures.pop()
        rows = [row.asDict() for row in writer._df.collect()]
        assert len({row["_id"] for row in rows}) == len(rows)
        if writer.given["mode"] == "overwrite":
            documents.clear()
        for row in rows:
            if row["_id"] in documents or writer.given["upsertDocument"]:
                existing_fields = (
                    documents.get(row["_id"], {})
                    if writer.given["operationType"] == "update"
                    else {}
                )
                documents[row["_id"]] = existing_fields | row

    return intercept(monkeypatch, DataFrameWriter, "save", save)


def read_stored_orders(spark, settings: Settings) -> dict:
    return {
        row._id: row.asDict()
        for row in Shop(spark, settings).collection(ORDERS).rows().collect()
    }


def test_mirror_matches_collection_after_retry(spark, monkeypatch, unruly, tmp_path):
    documents = {0: "left from an earlier load"}
    requests = mock_mongo_writes(monkeypatch, documents, [ConnectionError()])
    mirror = MongoMirror("mongodb://mongo.example.com", "shop")
    topics = ParquetTopics(str(unruly), files_per_batch=1)
    settings = Settings(ParquetSnapshots(str(unruly)), topics, str(tmp_path), mirror)
    with pytest.raises(ConnectionError):
        replicate_tables(spark, settings, ["orders"])
    replicate_tables(spark, settings, ["orders"])
    assert documents == read_stored_orders(spark, settings)
    load_writes = [("overwrite", "replace")]
    batch_writes = [("append", "replace"), ("append", "update")]
    assert [
        (request["mode"], request["operationType"]) for request in requests
    ] == load_writes * 2 + batch_writes * 3
    assert (
        requests[-1].items()
        >= {"format": "mongodb", "collection": "orders", "idFieldList": "_id"}.items()
    )


def test_changes_in_log_order_are_mirrored_without_reading_the_collection(
    spark, monkeypatch, unruly, tmp_path
):
    documents = {}
    mock_mongo_writes(monkeypatch, documents, [])
    mirror = MongoMirror("mongodb://mongo.example.com", "shop", in_log_order=True)
    shop = Shop(spark, Settings.for_folder(unruly, store=str(tmp_path), mirror=mirror))
    orders = shop.collection(ORDERS)
    shop.load(orders)
    earlier_offsets = "log_offset < 1500000"
    later_offsets = "log_offset >= 1500000"
    with monkeypatch.context() as patched:
        patched.delattr(KeyedTable, "unmerged")
        for predicate in (earlier_offsets, earlier_offsets, later_offsets):
            orders.apply(shop.changes(ORDERS).filter(predicate), from_stream=True)
            assert documents == read_stored_orders(spark, shop.settings)
    # Repairs and scheduled merges may contain stale changes, so they are always checked against the collection.
    orders.apply(shop.changes(ORDERS).filter(earlier_offsets))
    assert documents == read_stored_orders(spark, shop.settings)


@pytest.mark.parametrize("option", ["keep_unsent", "by_lsn"])
def test_mirror_respects_non_default_replay_rules(
    spark, monkeypatch, unruly, tmp_path, option
):
    documents = {}
    mock_mongo_writes(monkeypatch, documents, [])
    mirror = MongoMirror("mongodb://mongo.example.com", "shop", in_log_order=True)
    topics = ParquetTopics(str(unruly), files_per_batch=1)
    settings = Settings(ParquetSnapshots(str(unruly)), topics, str(tmp_path), mirror)
    products_df = replicate_tables(
        spark, settings, ["products"], **{option: True}
    ).drop("collection")
    assert documents == {row._id: row.asDict() for row in products_df.collect()}


@pytest.mark.parametrize("rules", [Rules(), Rules(by_lsn=True, keep_unsent=True)])
def test_replay_does_not_restore_purged_rows_in_mirror(
    spark, monkeypatch, sample, tmp_path, rules
):
    documents = {}
    mock_mongo_writes(monkeypatch, documents, [])
    mirror = MongoMirror("mongodb://mongo.example.com", "shop", in_log_order=True)
    options = {
        "mirror": mirror,
        "rules": rules,
        "tables": (ORDERS,),
        "extra_fields": {"orders": {"channel": "string"}},
    }
    settings = Settings.for_folder(sample, store=str(tmp_path), **options)
    purged_ids = {
        row._id
        for row in purge_soft_deleted(spark, settings, "2025-06-01")
        .filter("purged")
        .collect()
    }
    replicate_tables(spark, settings)
    assert (
        purged_ids
        and purged_ids.isdisjoint(documents)
        and documents == read_stored_orders(spark, settings)
    )
