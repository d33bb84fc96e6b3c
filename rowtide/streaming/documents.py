"""Nested order documents, maintained incrementally from three CDC topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rowtide.operators.documents import with_items
from rowtide.operators.envelopes import changes
from rowtide.operators.joins import union_all
from rowtide.operators.lookups import filter_by_keys
from rowtide.operators.replay import get_current_rows, live
from rowtide.settings import Setup
from rowtide.shop import Shop, union_per_collection
from rowtide.store.collection import Collection
from rowtide.store.keyed import KeyedTable
from rowtide.store.scratch import ScratchSpace, cached
from rowtide.streaming.runner import StreamFlow, run_flows
from rowtide.tables import LINES, ORDERS, PRODUCTS, TableSpec

_SPECS = (ORDERS.only("customer_name", "status"), LINES, PRODUCTS.only("name"))
_DOCUMENT_SCHEMA = """
    _id bigint,
    document struct<
        version bigint, customer_name string, status string, cdc_changed string,
        items array<struct<
            order_detail_id bigint, product_id bigint, product_name string,
            unit_price float, quantity int, discount float>>>
"""


def stream_order_documents(spark: SparkSession, setup: Setup) -> DataFrame:
    """Maintain one nested document per order as orders, order lines and products change.

    The three topics are unioned into one stream so that the document table has a single writer. Each micro-batch
    rebuilds only the affected documents.
    """
    shop = Shop(spark, setup)
    documents = OrderDocuments(shop, shop.view_folder("order_documents"))

    def read_change_stream(spec: TableSpec) -> DataFrame:
        source = documents.sources[_SPECS.index(spec)]
        changes_df = changes(source.decode(shop.stream(spec)))
        return changes_df.select(*source.change_columns).withColumnRenamed(
            "image", spec.name
        )

    checkpoint = f"{documents.table.path}/checkpoint"
    run_flows(
        shop,
        StreamFlow(
            union_per_collection(read_change_stream, _SPECS),
            lambda batch_df, _: documents.apply(batch_df),
            checkpoint,
        ),
    )
    if not shop.settings.peek:
        # Build documents from the snapshots even if no micro-batch ran.
        documents.refresh()
    return documents.table.read().select("_id", "document.*").drop("version")


class OrderDocuments:
    """The document table and the column-pruned source replicas used to rebuild individual documents.

    Two link tables map each order to its past and present lines, and each product to its past and present orders.
    All tables share one version sequence. The document table's version identifies the source state it reflects,
    so the next `refresh` completes any work interrupted by a crash.
    """

    def __init__(self, shop: Shop, base_path: str):
        self.shop = shop
        self.table = KeyedTable(
            shop.spark, f"{base_path}/documents", _DOCUMENT_SCHEMA, ["_id"]
        )
        self.sources = [shop.replica(spec, base_path) for spec in _SPECS]
        self._lines_by_order = _LinkTable(
            shop.spark, f"{base_path}/lines_by_order", "order_id", "order_detail_id"
        )
        self._orders_by_product = _LinkTable(
            shop.spark, f"{base_path}/orders_by_product", "product_id", "order_id"
        )
        shop.side_by_side(shop.load_once, self.sources)

    def apply(self, batch_df: DataFrame) -> None:
        """Apply changes to all three tables. Each row's image is in the column named after its `collection`."""
        version = self._latest() + 1

        def apply_source_changes(source: Collection) -> None:
            changes_df = batch_df.filter(col("collection") == source.spec.name)
            source.apply(
                changes_df.withColumnRenamed(source.spec.name, "image"), version
            )

        first_source, *other_sources = self.sources
        with cached(batch_df):
            # Warm the cache with one write first. Concurrent writes would parse the same messages on different executors.
            apply_source_changes(first_source)
            self.shop.side_by_side(apply_source_changes, other_sources)
        self.refresh()

    def refresh(self) -> None:
        applied_version = self.table.version
        latest_version = self._latest()
        if applied_version == latest_version:
            return
        link_tables = [self._lines_by_order, self._orders_by_product]
        self.shop.side_by_side(
            lambda table: table.follow(self.sources[_SPECS.index(LINES)].records),
            link_tables,
        )
        with ScratchSpace(self.shop.spark) as scratch:
            if applied_version:
                orders_df, lines_df, products_df = self._affected_rows(
                    applied_version, scratch
                )
            else:
                orders_df, lines_df, products_df = (
                    source.rows() for source in self.sources
                )
            version_col = lit(latest_version).cast("bigint").alias("version")
            document_col = struct(
                version_col, "customer_name", "status", "cdc_changed", "items"
            )
            nested_df = with_items(orders_df, live(lines_df), products_df)
            self.table.merge(
                nested_df.select(
                    col("order_id").alias("_id"), document_col.alias("document")
                ),
                latest_version,
            )
        for table in (
            self.table,
            *link_tables,
            *[source.records for source in self.sources],
        ):
            table.tidy(self.shop.retention)

    def _latest(self) -> int:
        return max(source.records.version for source in self.sources)

    def _affected_rows(
        self, since_version: int, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the orders whose documents may be stale, their past and present lines, and those lines' products."""
        orders, lines, products = (source.records for source in self.sources)
        renamed_products_df = scratch.write(
            _find_renamed_products(products.changes_since(since_version))
        )
        order_key_dfs = [
            orders.written_since(since_version).selectExpr("_id AS order_id"),
            lines.changes_since(since_version).select("last_image.image.order_id"),
            filter_by_keys(
                self._orders_by_product.unmerged(), renamed_products_df
            ).select("order_id"),
        ]
        affected_keys_df = scratch.write(union_all(order_key_dfs).dropna().distinct())
        links_df = filter_by_keys(self._lines_by_order.unmerged(), affected_keys_df)
        line_keys_df = scratch.write(links_df.selectExpr("order_detail_id AS _id"))
        affected_lines_df = scratch.write(get_current_rows(lines.lookup(line_keys_df)))
        product_records_df = products.lookup(
            affected_lines_df.selectExpr("product_id AS _id")
        )
        return (
            get_current_rows(orders.lookup(affected_keys_df.toDF("_id"))),
            affected_lines_df,
            get_current_rows(product_records_df),
        )


class _LinkTable(KeyedTable):
    """A secondary index of all historical value pairs of two order line fields, sorted by the first field."""

    def __init__(self, spark: SparkSession, path: str, *fields: str):
        schema = ", ".join(f"{name} bigint" for name in (*fields, "version"))
        super().__init__(spark, path, schema, fields, clustered=True)

    def follow(self, lines: KeyedTable) -> None:
        indexed_version = self.version
        latest_version = lines.version
        if indexed_version < latest_version:
            # Links only identify candidates, so stale pairs are harmless and the lines can be read unmerged.
            written_df = lines.written_since(indexed_version, merged=False)
            pairs_df = written_df.select(
                *[f"last_image.image.{name}" for name in self.keys]
            )
            self.merge(
                pairs_df.dropna().withColumn(
                    "version", lit(latest_version).cast("bigint")
                ),
                latest_version,
            )


def _find_renamed_products(product_changes_df: DataFrame) -> DataFrame:
    """Return the IDs of products whose name changed. Other updates, such as stock changes, affect no document."""
    name_counts_df = product_changes_df.groupBy("_id", "last_image.image.name").agg(
        F.sum("sign").alias("net")
    )
    return name_counts_df.filter("net != 0").selectExpr("_id AS product_id")
