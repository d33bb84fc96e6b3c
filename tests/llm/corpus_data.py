"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import re
import string
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtide.llm.definitions import load_sql_definition

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases that word splitters and tokenizers often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u0301x",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "it's we'll THEY'RE 'll 's'''t",
    "日本語のテキスト 😀👩‍👩‍👧 ١٢٣ 12345678901234567890",
    "a <|endoftext|> b<|endoftext|><|startoftext|>  <|ENDOFTEXT|> <s> </s>",
    "trailing   \n\n  spaces   ",
    "a" * 3000 + " " * 700 + "=-" * 900,
]

# Column names that collide with the operators' intermediate columns.
CLASHING_NAMES = [
    "key",
    "row",
    "count",
    "fingerprint",
    "features",
    "passages",
    "cut",
    "found",
    "score",
    "payload",
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that share no long n-grams with those generated from another seed."""
    rng = Random(seed)
    stop_words = ["the", "of", "and", "in", "to", "a"]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices("etaoinshrdlué", k=rng.randint(4, 9)))
        )
        for _ in range(n_words)
    ]
    return [f"{word}." if rng.random() < 0.08 else word for word in words]


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs. Text given as a list of words is joined with spaces."""
    rows = [
        {"doc_id": doc_id, "text": " ".join(text) if isinstance(text, list) else text}
        for doc_id, text in rows
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def read_table_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()


def run_corpus_sql(folder: Path, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(load_sql_definition(query_name)).to_arrow_table()
