"""Read and write indexed WARC archives.

An archive is a folder of `.warc.gz` files and a Parquet table, `index`, with the file, offset, length, URL and
digest of each record. Readers filter the index with any predicate and fetch only the matching records: each task
sorts its byte ranges and coalesces nearby ones into a few large reads. The index is committed after the data files,
so its presence marks the archive as complete. Unindexed files are orphans from task retries and are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowtide.llm import task_files
from rowtide.llm.arrays import sizes_to_offsets
from rowtide.llm.tasks import map_partitions, iter_text_batches
from rowtide.llm.warc_format import (
    REVISIT_PROFILE,
    Record,
    labelled_digest,
    pack,
    target_uri,
    unpack,
)
from rowtide.operators.joins import salted_join
from rowtide.store import files
from rowtide.store.scratch import materialize, materialize_with_max_count

# Payloads of at least this size are deduplicated.
REVISIT_BYTES = 1000
# Reading across a gap of up to MAX_GAP_BYTES is cheaper than another request. MAX_READ_BYTES caps a coalesced read.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20

# Extension field, as permitted by the WARC standard.
_PAGE_ID_HEADER = "WARC-Page-ID"
_RANGE_COLUMNS = ["file", "offset", "length"]
_RECORD_SCHEMA = "page_id long, url string, record_type string, record_id string, refers_to_record string, payload binary"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = REVISIT_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to a new folder accessible to all executors.

    The payload is the UTF-8 encoded html, with null treated as empty. Identical payloads of at least `revisit_bytes`
    are deduplicated: the row with the largest page_id (nulls sort lowest) becomes the response record, and the rest
    become revisit records that refer to it. Fully duplicate rows produce identical records with the same record id.
    `captured_at` defaults to now.
    """
    if files.exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in islice(batches, 1):
            # Row order can differ between task attempts, so each attempt writes its own file.
            filename = f"records-{TaskContext.get().partitionId():07d}-{TaskContext.get().taskAttemptId()}.warc.gz"
            yield from _write_file(
                chain([first_batch], batches), folder, filename, date
            )

    schema = (
        "page_id long, url string, digest string, record_id string, record_type string"
    )
    records = _mark_revisits(pages, revisit_bytes)
    index = map_partitions(
        records, write_file, f"{schema}, file string, offset long, length long"
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index as (page_id, url, digest, record_id, record_type, file, offset, length).

    `digest` is the hex SHA-1 of the payload.
    """
    return spark.read.parquet(f"{folder}/index")


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return the stored (page_id, url, record_type, record_id, refers_to_record, payload) for the given index rows."""
    return _fetch_records(index_rows.select(*_RANGE_COLUMNS), folder).select("record.*")


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Return (page_id, url, record_type, refers_to, payload) for the given index rows, resolving revisits.

    A revisit gets the payload and page_id (as `refers_to`) of its response, even if that is not in `index_rows`.
    """
    responses = read_records(index_rows.where("record_type = 'response'"), folder)
    revisits = materialize(
        read_records(index_rows.where("record_type = 'revisit'"), folder).drop(
            "payload"
        )
    )
    ranges = read_index(index_rows.sparkSession, folder).where(
        "record_type = 'response'"
    )
    ranges = ranges.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min(struct(*_RANGE_COLUMNS)).alias("place")
    )
    revisits_with_ranges = salted_join(
        revisits, ranges, ["refers_to_record"], ["record_id"], "inner"
    )
    resolved_revisits = _fetch_records(
        revisits_with_ranges.select("place.*", "page_id", "url", "record_type"), folder
    )
    common_columns = ["page_id", "url", "record_type"]
    return responses.select(
        *common_columns, lit(None).cast("long").alias("refers_to"), "payload"
    ).union(
        resolved_revisits.select(*common_columns, "record.page_id", "record.payload")
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that each group can be fetched in a single read."""
    group, end = [], 0
    for offset, length in ranges:
        if group and (
            offset - end > MAX_GAP_BYTES
            or offset + length - group[0][0] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
        end = offset + length
    if group:
        yield group


def _mark_revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add `digest`, `record_id` and `record_type` to each page, plus the `original` record that revisits refer to."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    records = pages.select(col("page_id").cast("long"), "url", payload).withColumn(
        "digest", sha1("payload")
    )
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", record_uuid)
    groups = records.groupBy("digest").agg(
        F.max(
            when(
                F.length("payload") >= revisit_bytes,
                struct("page_id", "record_id", "url"),
            )
        ).alias("original"),
        count("*").alias("count"),
    )
    groups, max_count = materialize_with_max_count(groups.where("count > 1"))
    records = salted_join(
        records,
        groups.drop("count"),
        ["digest"],
        ["record_id"],
        counts=groups,
        busiest=max_count,
    )
    return records.withColumn(
        "record_type",
        expr("IF(original.record_id != record_id, 'revisit', 'response')"),
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, filename: str, date: str
) -> Iterator[pa.RecordBatch]:
    with task_files.created(f"{folder}/{filename}") as stream:
        for batch in batches:
            for rows, _ in iter_text_batches(batch["payload"]):
                members = [
                    _build_gzip_member(page, date) for page in batch[rows].to_pylist()
                ]
                lengths = [len(member) for member in members]
                offsets = stream.tell() + sizes_to_offsets(lengths)[:-1]
                index_rows = batch[rows].select(
                    ["page_id", "url", "digest", "record_id", "record_type"]
                )
                for column, values in zip(
                    _RANGE_COLUMNS, ([filename] * len(members), offsets, lengths)
                ):
                    index_rows = index_rows.append_column(column, pa.array(values))
                stream.write(b"".join(members))
                yield index_rows


def _build_gzip_member(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": labelled_digest(bytes.fromhex(page["digest"])),
    }
    if page["page_id"] is not None:
        headers[_PAGE_ID_HEADER] = page["page_id"]
    if page["record_type"] == "response":
        return pack(Record(headers, page["payload"]), len(page["payload"]))
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": page["original"]["record_id"],
        "WARC-Refers-To-Target-URI": target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return pack(Record(headers, b""), len(page["payload"]))


def _fetch_records(requests: DataFrame, folder: str) -> DataFrame:
    """Add a `record` column read from each row's byte range.

    Partitioning uses all columns to avoid skew when many rows request the same record.
    """
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_type = to_arrow_type(record_schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_emitted, records, buffered_bytes = 0, [], 0
            for record in _read(
                folder, zip(*(batch[column].to_pylist() for column in _RANGE_COLUMNS))
            ):
                records.append(_record_to_row(record))
                buffered_bytes += len(record.payload)
                if buffered_bytes > MAX_READ_BYTES or n_emitted + len(records) == len(
                    batch
                ):
                    yield batch.slice(n_emitted, len(records)).append_column(
                        "record", pa.array(records, arrow_type)
                    )
                    n_emitted = n_emitted + len(records)
                    records = []
                    buffered_bytes = 0

    sorted_requests = requests.repartitionByRange(
        *requests.columns
    ).sortWithinPartitions(*_RANGE_COLUMNS)
    return map_partitions(
        sorted_requests,
        read_ranges,
        StructType(requests.schema.fields[:]).add("record", record_schema),
    )


def _read(folder: str, ranges: Iterable[tuple[str, int, int]]) -> Iterator[Record]:
    for filename, file_ranges in groupby(ranges, itemgetter(0)):
        with task_files.opened(f"{folder}/{filename}") as source:
            for group in coalesce_ranges(entry[1:] for entry in file_ranges):
                start = group[0][0]
                data = memoryview(source.read_at(sum(group[-1]) - start, start))
                for offset, length in group:
                    yield unpack(data[offset - start : offset - start + length])


def _record_to_row(record: Record) -> tuple:
    headers = record.headers
    page_id = int(headers[_PAGE_ID_HEADER]) if _PAGE_ID_HEADER in headers else None
    header_values = map(
        headers.get,
        ("WARC-Target-URI", "WARC-Type", "WARC-Record-ID", "WARC-Refers-To"),
    )
    return page_id, *header_values, record.payload
