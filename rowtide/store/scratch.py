"""Intermediate results, materialized in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtide.store import files


def new_scratch_path(spark: SparkSession) -> str:
    """The path of a new folder below `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/rowtide-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, to compute them once, truncate lineage and get size statistics."""
    return _written(rows, new_scratch_path(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized_df, observation.get


def materialize_with_max_count(counts: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `counts` and also return the maximum of its `count` column, or 0 if it is empty."""
    materialized_df, metrics = materialize_with_metrics(counts, greatest=F.max("count"))
    return materialized_df, metrics["greatest"] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache a micro-batch on the executors for the duration of a `with` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield
        return
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within a `with` block, have Spark clean up each query's shuffle files as soon as its result is written.

    Otherwise they remain until the next garbage collection, and a multi-step job needs disk space for all at once.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


class ScratchSpace:
    """Temporary tables that are deleted when the `with` block exits, so long-running streams do not accumulate them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        files.remove(self._spark, self._folder)

    def write(self, rows: DataFrame) -> DataFrame:
        return _written(rows, f"{self._folder}/{uuid4().hex}")


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
