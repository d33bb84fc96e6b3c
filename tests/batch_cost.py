"""Use Spark's event log to measure how many rows a fixed micro-batch reads from a small and a large store.

This needs its own SparkSession, so it runs as a script: `python -m tests.batch_cost FOLDER JOB...` prints JSON.
All messages are synthetic.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide import LINES, ORDERS, PRODUCTS, TABLES, Settings, TableSpec
from rowtide.jobs import STREAMING, discover_jobs
from rowtide.operators.envelopes import encode

SIZES = (12_000, 120_000)
# Number of late-arriving messages in the batch. Their offsets are evenly spaced across the history.
_LATE = 12

# SQL expressions that derive a row from the message `id`. Product 0 is a hot key and is often out of stock.
_PRODUCT_ID_SQL = "IF(id % 3 = 0, 0, id div 10)"
_COLUMN_EXPRESSIONS = {
    ORDERS: ["id", "'An'", "'Elm'", "'01'", "timestamp_seconds(id)", "'pending'"],
    PRODUCTS: [_PRODUCT_ID_SQL, "'Mug'", "''", "9.99", "id % 17"],
    LINES: ["id", "id div 2 * 2", _PRODUCT_ID_SQL, "9.99", "1", "0"],
}


def _generate_rows(ids_df: DataFrame, spec: TableSpec) -> DataFrame:
    select_exprs = [
        f"CAST({expr} AS {field.type}) AS {field.name}"
        for expr, field in zip(_COLUMN_EXPRESSIONS[spec], spec.fields)
    ]
    return ids_df.selectExpr("*", *select_exprs)


def _write_topic_messages(ids_df: DataFrame, folder: Path) -> None:
    metadata_df = ids_df.selectExpr(
        "id", "'shop' AS topic", "0 AS log_partition", "timestamp_seconds(id) AS log_ts"
    )
    for spec in TABLES:
        messages_df = _generate_rows(metadata_df, spec).select(
            *encode(spec, "c", col("log_ts")), *metadata_df.columns
        )
        messages_df = messages_df.withColumnRenamed("id", "log_offset")
        messages_df.write.mode("append").parquet(
            str(folder / f"{spec.name}_topic.parquet")
        )


def _count_rows_read(event_log_folder: Path) -> Counter:
    case_by_stage, rows_read = {}, Counter()
    for line in next(event_log_folder.glob("local-*")).read_text().splitlines():
        event = json.loads(line)
        if event["Event"] == "SparkListenerStageSubmitted":
            case_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "case"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            rows_read[case_by_stage[event["Stage ID"]]] += event["Task Metrics"][
                "Input Metrics"
            ]["Records Read"]
    return rows_read


def measure_rows_read(folder: Path, job_names: list[str]) -> dict[str, list[int]]:
    spark_conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "4g",
        "spark.ui.enabled": False,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.eventLog.enabled": True,
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": False,
        "spark.eventLog.rolling.enabled": False,
    }
    spark = SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    jobs = discover_jobs(STREAMING)

    def run_all_jobs(phase: str) -> None:
        def run_job(name: str, size: int) -> None:
            spark.sparkContext.setLocalProperty("case", f"{phase} {name} {size}")
            jobs[name](
                spark,
                Settings.for_folder(
                    folder / str(size), store=str(folder / f"{name}-{size}")
                ),
            )

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(run_job, *zip(*product(job_names, SIZES))))

    for size in SIZES:
        _write_topic_messages(
            spark.range(size).filter(f"id % {size // _LATE} != 51"), folder / str(size)
        )
        for spec in TABLES:
            snapshot_df = (
                _generate_rows(spark.range(size), spec)
                .dropDuplicates([spec.key])
                .drop("id")
            )
            snapshot_df.write.parquet(
                str(folder / str(size) / f"{spec.name}_snapshot.parquet")
            )
    run_all_jobs("history")
    for size in SIZES:
        late_ids_df = spark.range(51, size, size // _LATE)
        new_ids_df = spark.range(10**6, 10**6 + 2000)
        _write_topic_messages(
            late_ids_df.union(new_ids_df).coalesce(1), folder / str(size)
        )
    run_all_jobs("batch")
    spark.stop()
    rows_read = _count_rows_read(folder)
    return {
        name: [rows_read[f"batch {name} {size}"] for size in SIZES]
        for name in job_names
    }


if __name__ == "__main__":
    print(json.dumps(measure_rows_read(Path(sys.argv[1]), sys.argv[2:])))
