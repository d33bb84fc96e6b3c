"""Erasure of personal data from the store."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, when

from rowtide.functions.contacts import valid_phone
from rowtide.operators.envelopes import (
    HAS_KEY,
    IS_REJECTED,
    MESSAGE_ID_COLUMNS,
    decode,
    message_key,
)
from rowtide.operators.joins import salted_join, union_all
from rowtide.settings import Setup
from rowtide.shop import Shop
from rowtide.store.keyed import KeyedTable
from rowtide.store.scratch import ScratchSpace
from rowtide.tables import ORDERS, TableSpec

log = logging.getLogger(__name__)


def erase_customer_data(
    spark: SparkSession, setup: Setup, requests: DataFrame | str
) -> DataFrame:
    """Erase every order ever linked to a requested phone number from the collection, raw archive and quarantine.

    `requests` is a DataFrame or Parquet path with a `phone` column. The archive and quarantine are first synced
    with the topic. Erased messages keep their key and log position so that they cannot be re-ingested. Messages
    without a valid envelope are matched to an order by `msg_key`. The job is idempotent and safe to retry after
    a failure. Returns the archive.

    Superseded versions of the three tables are deleted if this run wrote them. Those from earlier runs are logged
    as a warning and listed by `superseded_folders`; erasure is complete only once the operator has deleted them.
    """
    shop = Shop(spark, setup)
    spec = ORDERS.only("phone")
    orders = shop.built(ORDERS)
    archive = shop.archive(ORDERS)
    quarantine = shop.quarantine(ORDERS)
    archive.admit(shop.topic(ORDERS))
    requests = spark.read.parquet(requests) if isinstance(requests, str) else requests
    # Persist the order IDs first, because erasure removes the link between a phone number and its orders.
    erasure_log = KeyedTable(
        spark,
        f"{shop.store}/erasures/orders",
        "_id bigint, erased_at timestamp",
        ["_id"],
        F.min,
    )

    with ScratchSpace(spark) as scratch:
        messages = scratch.write(
            _with_order_and_phone(decode(archive.read(), spec), spec)
        )
        quarantine.admit(messages)
        sources = [
            messages,
            orders.rows(),
            shop.snapshot(spec).withColumnRenamed(spec.key, "_id"),
        ]
        contacts = union_all(
            df.select("_id", valid_phone().alias("phone")) for df in sources
        )
        # The salted join reads the contacts to count keys and again to join. Both share one scan unless the join
        # adds a filter, so drop nulls here and materialize the requests as a plain table.
        contacts = contacts.filter("_id IS NOT NULL AND phone IS NOT NULL").distinct()
        requested_phones = scratch.write(requests.select("phone").distinct())
        matched_orders = salted_join(
            contacts, requested_phones, ["phone"], ["_id"], "left_semi"
        )
        erasure_log.merge(
            matched_orders.select("_id", current_timestamp().alias("erased_at"))
        )

        keys_to_erase = erasure_log.read().select("_id")
        message_order_ids = messages.select(*MESSAGE_ID_COLUMNS, "_id")
        positions = scratch.write(
            salted_join(
                message_order_ids,
                keys_to_erase,
                ["_id"],
                MESSAGE_ID_COLUMNS,
                "left_semi",
            )
        )
        orders.erase(keys_to_erase)
        quarantine.messages.erase(positions)
        archive.erase(positions)

    for table in (orders.records, quarantine.messages.table, archive.table):
        table.release(timedelta(0))
        if remaining_folders := table.superseded():
            log.warning(
                "delete these folders of earlier runs to complete the erasure: %s",
                ", ".join(remaining_folders),
            )
    return archive.read()


def _with_order_and_phone(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Select log position, class, order ID and phone. Only rejected messages keep their payload, for quarantine."""
    return decoded.select(
        *MESSAGE_ID_COLUMNS,
        "message_class",
        when(expr(HAS_KEY), col("_id")).otherwise(message_key(spec)).alias("_id"),
        when(expr(HAS_KEY), col("image.phone")).alias("phone"),
        *[
            when(expr(IS_REJECTED), col(name)).alias(name)
            for name in ("log_ts", "msg_key", "msg_value")
        ],
    )
