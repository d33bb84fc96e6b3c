"""Shuffles records that are too numerous to store one per row, such as one record for every word in a corpus.

Records are serialised into *packs*: the raw bytes of an array of records from one bucket. A bucket can have several
*parts*, each with its own record type, which a task receives in ascending order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.arrays import binary_array, run_offsets
from rowtide.llm.words import HASH_MULTIPLIER

PACK_SCHEMA = "bucket long, part long, pack binary"

_CONCAT_BYTES = 8 << 20


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, field in zip(dtype.names, fields):
        records[name] = field
    return records


def pack_records(records: np.ndarray, buckets: np.ndarray, part: int) -> pa.RecordBatch:
    """Serialise each run of consecutive records with the same bucket into one row."""
    bounds = run_offsets(buckets)
    return make_pack_batch(
        buckets[bounds[:-1]],
        part,
        binary_array(records.view(np.uint8), bounds * records.itemsize),
    )


def make_pack_batch(buckets: np.ndarray, part: int, packs: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets,
            "part": np.full(len(packs), part),
            "pack": packs.cast(pa.binary()),
        }
    )


def assign_buckets(ids: np.ndarray, buckets: int) -> np.ndarray:
    return ((ids.astype(np.uint64) * HASH_MULTIPLIER >> 32) * buckets >> 32).astype(
        np.int64
    )


def partition_records(
    records: np.ndarray, ids: np.ndarray, buckets: int, part: int
) -> pa.RecordBatch:
    """Hash-partition records by `ids` into one pack per bucket, preserving record order within each pack."""
    bucket_ids = assign_buckets(ids, buckets)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    return pack_records(records.take(order), bucket_ids[order], part)


def repartition_by_bucket(packs: DataFrame, num_partitions: int) -> DataFrame:
    return packs.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket", "part"
    )


def iter_pack_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    """Yield (part, packs) for each part of each bucket."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    return (
        (part, map(itemgetter(2), group))
        for (_, part), group in groupby(rows, itemgetter(0, 1))
    )


def concat_packs(packs: Iterable[bytes]) -> Iterator[bytearray]:
    """Concatenate packs into chunks of a few megabytes, without splitting any pack."""
    buffer = bytearray()
    for pack in packs:
        buffer += pack
        if len(buffer) >= _CONCAT_BYTES:
            yield buffer
            buffer = bytearray()
    if buffer:
        yield buffer


def group_offsets(records: np.ndarray, *keys: str) -> np.ndarray:
    """Return `run_offsets` for runs of records with the same composite key."""
    is_boundary = np.zeros(len(records) + 1, bool)
    for key in keys:
        is_boundary[run_offsets(records[key])] = True
    return np.flatnonzero(is_boundary)


def sort_records(records: np.ndarray, *keys: str) -> np.ndarray:
    """Sort records by `keys`. Each key costs a sort, so keys are bit-packed into 64 bits where their ranges allow."""
    if not len(records):
        return records
    packed_keys, free_bits = [], 0
    for key in keys:
        values = (records[key].astype(np.int64) - records[key].min()).view(np.uint64)
        key_bits = int(values.max()).bit_length()
        if packed_keys and key_bits <= free_bits:
            packed_keys[-1], free_bits = (
                packed_keys[-1] << key_bits | values,
                free_bits - key_bits,
            )
        else:
            packed_keys.append(values)
            free_bits = 64 - key_bits
    return records.take(
        np.argsort(packed_keys[0])
        if len(packed_keys) == 1
        else np.lexsort(packed_keys[::-1])
    )
