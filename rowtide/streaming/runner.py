"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.settings import Settings
from rowtide.shop import Shop
from rowtide.store.keyed import Adjustments, KeyedTable, IncrementalView

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamFlow:
    """A streaming DataFrame with its `foreachBatch` handler and checkpoint location.

    The last micro-batch is replayed after a crash, so `on_batch` must be idempotent.
    """

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    checkpoint: str

    def start(self, settings: Settings) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if settings.drain
            else {"processingTime": settings.trigger_interval}
        )
        writer = self.stream.writeStream.foreachBatch(self.on_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()


def run_flows(shop: Shop, *flows: StreamFlow) -> None:
    """Run the flows concurrently until all terminate. If one fails, stop the others and raise its error."""
    if shop.settings.peek:
        return
    active_queries: list[StreamingQuery] = []
    try:
        for flow in flows:
            active_queries.append(flow.start(shop.settings))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def keep(shop: Shop, records_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Merge a stream of records into a table and return the table's rows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df)
        table.tidy(shop.retention)

    run_flows(shop, StreamFlow(records_df, process_batch, f"{table.path}/checkpoint"))
    return table.read()


@dataclass(frozen=True)
class ViewPipeline:
    """A stream of records, the `state` table they are merged into, and the incremental view derived from it."""

    records: DataFrame
    state: KeyedTable
    view: IncrementalView
    adjustments: Adjustments

    def flow(self, retention: timedelta) -> StreamFlow:
        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.state.merge(batch_df)
            self.view.follow(self.state, self.adjustments, retention)

        return StreamFlow(self.records, process_batch, f"{self.state.path}/checkpoint")


def maintain_views(shop: Shop, pipelines: Collection[ViewPipeline]) -> None:
    run_flows(shop, *[pipeline.flow(shop.retention) for pipeline in pipelines])
    if not shop.settings.peek:
        # Refresh the views even if no micro-batch ran, since a state table may hold snapshot rows.
        for pipeline in pipelines:
            pipeline.view.follow(pipeline.state, pipeline.adjustments, shop.retention)


def maintain_view(
    shop: Shop,
    records_df: DataFrame,
    state: KeyedTable,
    view: IncrementalView,
    adjustments: Adjustments,
) -> DataFrame:
    """Merge a stream of records into `state`, update `view` after each micro-batch, and return the view's rows."""
    maintain_views(shop, [ViewPipeline(records_df, state, view, adjustments)])
    return view.read()
