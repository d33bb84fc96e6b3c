"""Store a tokenized corpus as flat binary files that can be memory-mapped for training.

A dataset is a folder with three little-endian files per shard and a Parquet `manifest` with one row per shard:

    shard-N.tokens    concatenated token ids of the shard's documents: uint16 if all ids fit, else uint32
    shard-N.offsets   uint64, the start offset of each document in the tokens file, plus the final end offset
    shard-N.doc_ids   int64, the id of each document

Shards are range-partitioned by doc_id and written independently. The manifest's `base`, a prefix sum of the shard
sizes, converts shard-local offsets to global offsets. The manifest is written last, so its presence marks the
dataset as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rowtide.llm import task_files
from rowtide.llm.arrays import (
    as_strings,
    binary_array,
    list_array,
    sizes_to_offsets,
    batch_slices,
)
from rowtide.llm.splicing import PipelineEncoder, chunk_encoder, encode_in_chunks
from rowtide.llm.tasks import map_partitions, iter_text_batches
from rowtide.llm.tokenizer_files import load_tokenizer
from rowtide.llm.word_encoder import word_encoder
from rowtide.store import files
from rowtide.store.scratch import materialize

_SHARD_SCHEMA = (
    "shard int, dtype string, n_documents long, n_without_id long, n_tokens long"
)
_BATCH_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    *,
    word_by_word: bool = False,
) -> None:
    """Tokenize each text with a tokenizers `.json` file, append `eos_id`, and write in ascending doc_id order.

    `folder` must not exist and must be accessible to all executors. No other special tokens are added, so a null
    or empty text produces only the EOS token. Every row is written: null ids sort first, and duplicate ids are
    ordered by text hash. Empty input produces an empty manifest.

    Set `word_by_word` for the tokenizers that `word_encoder` supports. Each distinct word is then encoded only once,
    which gives the same ids several times faster.
    """
    if files.exists(documents.sparkSession, folder):
        raise FileExistsError(folder)
    encoder = _Encoder(Path(tokenizer_path).read_bytes(), eos_id, word_by_word)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in islice(batches, 1):
            shard = TaskContext.get().partitionId()
            yield _write_shard(chain([first_batch], batches), folder, shard, encoder)

    sort_keys = ["doc_id", "text_hash"]
    texts = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    shards = materialize(map_partitions(sorted_texts, write_shard, _SHARD_SCHEMA))
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return (doc_id, start, n_tokens, token_ids) for each document, where `start` is its global token offset.

    `token_ids` is an array of longs, or binary little-endian uint32 values if `packed` is set.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(folder, entry, packed)

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<long>'}"
    return map_partitions(
        manifest.repartition(max(1, manifest.count())), read_shards, schema
    )


def shard_path(folder: str, shard: int, extension: str) -> str:
    """Return the path of a shard's `tokens`, `offsets` or `doc_ids` file."""
    return f"{folder}/shard-{shard:07d}.{extension}"


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, shard: int, encoder: _Encoder
) -> pa.RecordBatch:
    n_documents = n_without_id = n_tokens = 0
    with (
        task_files.created(shard_path(folder, shard, "tokens")) as tokens_file,
        task_files.created(shard_path(folder, shard, "offsets")) as offsets_file,
        task_files.created(shard_path(folder, shard, "doc_ids")) as ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(batch)
            n_without_id += batch["doc_id"].null_count
            for _, texts in iter_text_batches(batch["text"], _BATCH_BYTES):
                tokens, offsets = encoder.encode_with_ends(texts)
                tokens_file.write(tokens)
                offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += len(tokens)
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "dtype": [encoder.dtype.str],
            "n_documents": [n_documents],
            "n_without_id": [n_without_id],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(folder: str, entry: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    dtype = np.dtype(entry["dtype"])
    with (
        task_files.opened(shard_path(folder, entry["shard"], "tokens")) as tokens_file,
        task_files.opened(
            shard_path(folder, entry["shard"], "offsets")
        ) as offsets_file,
        task_files.opened(shard_path(folder, entry["shard"], "doc_ids")) as ids_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(ids_file.read_buffer(), "<i8")
        actual_sizes = (len(doc_ids), len(offsets) - 1, tokens_file.size())
        if actual_sizes != (
            entry["n_documents"],
            entry["n_documents"],
            entry["n_tokens"] * dtype.itemsize,
        ):
            raise ValueError(
                f"the files of shard {entry['shard']} in {folder} do not match the manifest"
            )
        doc_ids = pa.array(
            doc_ids, mask=np.arange(len(doc_ids)) < entry["n_without_id"]
        )
        sizes = np.diff(offsets)
        for rows in batch_slices(sizes, _TOKENS_PER_BATCH):
            batch_offsets = sizes_to_offsets(sizes[rows])
            tokens = np.frombuffer(
                tokens_file.read_buffer(batch_offsets[-1] * dtype.itemsize), dtype
            )
            if packed:
                token_ids = binary_array(tokens.astype("<u4"), 4 * batch_offsets).cast(
                    pa.binary()
                )
            else:
                token_ids = list_array(tokens.astype(np.int64), batch_offsets)
            starts = entry["base"] + offsets[rows]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": starts,
                    "n_tokens": sizes[rows],
                    "token_ids": token_ids,
                }
            )


class _Encoder:
    def __init__(self, content: bytes, eos_id: int, word_by_word: bool):
        self._content = content
        self._end_id = eos_id
        self._word_by_word = word_by_word
        max_token_id = max(eos_id, *load_tokenizer(content).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def encode_with_ends(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an EOS token after each text, and the per-text offsets."""
        ids, offsets = (
            word_encoder(self._content).encode(texts)
            if self._word_by_word
            else self._spliced(texts)
        )
        return np.insert(
            ids.astype(self.dtype), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _spliced(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        encoder = chunk_encoder(PipelineEncoder, self._content)
        ids = [
            np.fromiter(chain.from_iterable(encode_in_chunks(encoder, text)), np.uint32)
            for text in as_strings(texts)
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(token_ids) for token_ids in ids]
        )
