"""Builders for small shop test datasets. All names, phone numbers and malformed messages are synthetic."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowtide import LINES, ORDERS, PRODUCTS, TABLES, TableSpec

EPOCH = datetime(1970, 1, 1)
NUM_CHUNKS = 3

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_MESSAGE_FIELDS = {
    "msg_key": pa.binary(),
    "msg_value": pa.binary(),
    "topic": pa.string(),
    "log_partition": pa.int32(),
    "log_offset": pa.int64(),
    "log_ts": pa.timestamp("us"),
}


def envelope(op: str, row: dict | None, **extra_fields) -> dict:
    return {
        "before": row if op == "d" else None,
        "after": None if op == "d" else row,
        "op": op,
        **extra_fields,
    }


def make_message(
    offset: int,
    value: dict | str | bytes | None,
    partition: int = 0,
    at: datetime = datetime(2025, 4, 2),
    key: dict | bytes | None = None,
) -> dict:
    return {
        "msg_key": _as_bytes(key),
        "msg_value": _as_bytes(value),
        "topic": "shop",
        "log_partition": partition,
        "log_offset": offset,
        "log_ts": at,
    }


def _as_bytes(content: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(content) if isinstance(content, dict) else content
    return text.encode() if isinstance(text, str) else text


def make_message_table(messages: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(messages, pa.schema(_MESSAGE_FIELDS))


def make_message_df(spark: SparkSession, messages: list[dict]) -> DataFrame:
    schema = pa.schema({**_MESSAGE_FIELDS, "log_ts": pa.timestamp("us", "UTC")})
    return spark.createDataFrame(pa.Table.from_pylist(messages, schema))


@dataclass
class ShopData:
    snapshots: dict[TableSpec, list[dict]] = field(default_factory=dict)
    topics: dict[TableSpec, list[dict]] = field(default_factory=dict)

    def write(self, folder: Path, chunks: range = range(NUM_CHUNKS)) -> Path:
        """Write the snapshots and the selected chunks of each topic, one Parquet file per chunk."""
        for spec in TABLES:
            topic_dir = folder / f"{spec.name}_topic.parquet"
            topic_dir.mkdir(parents=True, exist_ok=True)
            for chunk in chunks:
                messages = self.topics.get(spec, [])[chunk::NUM_CHUNKS]
                pq.write_table(
                    make_message_table(messages), topic_dir / f"{chunk}.parquet"
                )
            schema = pa.schema(
                {column.name: _ARROW_TYPES[column.type] for column in spec.fields}
            )
            rows = pa.Table.from_pylist(self.snapshots.get(spec, []), schema)
            pq.write_table(rows, folder / f"{spec.name}_snapshot.parquet")
            pq.write_table(
                rows[len(rows) // 4 :], folder / f"{spec.name}_later_snapshot.parquet"
            )
        return folder


def make_empty_shop() -> ShopData:
    return ShopData()


def make_adversarial_shop(seed: int = 7) -> ShopData:
    """Generate a dataset with many out-of-order messages over a small set of keys.

    Includes a hot key, duplicate deliveries, re-sent values, ties, nulls, malformed messages and boundary timestamps.
    Large offset gaps spread a key's messages over many blocks, and a key can appear in several partitions.
    """
    gen = _RandomDataGenerator(seed)
    return ShopData(
        {spec: gen.snapshot(spec) for spec in TABLES},
        {spec: gen.topic(spec) for spec in TABLES},
    )


class _RandomDataGenerator(Random):
    KEYS = {
        ORDERS: range(1, 61),
        PRODUCTS: range(1, 19),
        LINES: range(2**31 - 100, 2**31 + 200),
    }
    MOMENTS = "03-02 03-15T09 03-15T12 03-15T15 03-17 04-01 04-15 04-20 05-01 05-29 06-01".split()
    NUDGES = [
        timedelta(minutes=m, microseconds=us)
        for m in (0, 0, 20, 30, 60, 90, -60, -1500)
        for us in (0, 0, 1, -1)
    ]
    JUNK = [None, None, b"", b"ping", b"[1]", b"7", b"null"]
    JUNK += [b'{"op":"c","after":{"name":"\xc3', b'{"op":"u","after":5}']
    UNFIT = [
        "3",
        "-4",
        "007",
        "2.50",
        "AAAABso=",
        "",
        2.5,
        2**31,
        2**70,
        1e39,
        True,
        [],
        {},
        None,
    ]

    def snapshot(self, spec: TableSpec) -> list[dict]:
        rows = [self.row(spec, key) for key in self.KEYS[spec] if self.random() < 0.6]
        for row in rows:
            if row.get("order_date") is not None:
                row["order_date"] = EPOCH + timedelta(microseconds=row["order_date"])
            if row.get("price") is not None:
                row["price"] = round(Decimal(row["price"]), 2)
        required_columns = [column.name for column in spec.fields if column.required]
        return [
            row
            for row in rows
            if all(row[name] is not None for name in required_columns)
        ]

    def topic(self, spec: TableSpec) -> list[dict]:
        offsets, messages = [0, 0, 0], []
        for _ in range(700):
            partition = self.randrange(len(offsets))
            offsets[partition] += self.choice([1, 1, 2, 3]) * 4096
            is_resend = messages and self.random() < 0.08
            value = (
                self.choice(messages)["msg_value"] if is_resend else self.value(spec)
            )
            # Message keys are independent of the values and may be malformed; this must not affect any replay.
            key_id = self.KEYS[spec][len(messages) % len(self.KEYS[spec])]
            key = [
                {spec.key: key_id},
                {spec.key: key_id},
                {spec.key: str(key_id)},
                b"junk",
                None,
            ][len(messages) % 5]
            messages.append(
                make_message(offsets[partition], value, partition, self.time(), key)
            )
        messages += self.sample(messages, 100)
        self.shuffle(messages)
        return messages

    def value(self, spec: TableSpec) -> dict | bytes | None:
        if self.random() < 0.06:
            return self.choice(self.JUNK)
        row = self.row(spec, self.key(spec))
        if self.random() < 0.15:
            numeric_columns = [
                column.name for column in spec.fields if not column.is_text
            ]
            row[self.choice(numeric_columns)] = self.choice(self.UNFIT)
        if self.random() < 0.05:
            del row[self.choice(spec.columns)]
        if self.random() < 0.4:
            channel = self.choice(["web", "app", None, 4])
            row |= {
                "channel": channel,
                "coupon_code": "SAVE",
                "Tags": self.choice(self.UNFIT),
            }
        lsn = self.randrange(1, 400)
        source = {
            "ts_ms": self.millis(),
            "lsn": self.choice([lsn] * 9 + [None, "x"]),
            "txId": self.choice([lsn // 20] * 9 + [None]),
        }
        op = self.choice([*"cccuuuuuuddr" * 5, "C", "u ", "t", 2, None])
        payload = envelope(
            op, row, ts_ms=self.millis(), source=self.choice([source] * 15 + [None, 5])
        )
        return {"schema": {}, "payload": payload} if self.random() < 0.04 else payload

    def row(self, spec: TableSpec, key: int) -> dict:
        if spec == ORDERS:
            values = [
                self.choice(
                    ["An", "an ", "Bình", "Bình", "", None, "😀" * 100, "x" * 101]
                ),
                self.choice(
                    [
                        f"{self.randrange(25)} Elm",
                        f" {self.randrange(25)}  ELM ",
                        "  ",
                        None,
                    ]
                ),
                self.choice(
                    [f"0{self.randrange(25)}"] * 5
                    + ["", "9999999999", "01234567890", None]
                ),
                self.choice(
                    [(self.time() - EPOCH) // timedelta(microseconds=1)] * 8
                    + [-1, None]
                ),
                self.choice(
                    ["pending"] * 4
                    + ["shipped", "delivered", "cancelled", "Pending", "pending ", None]
                ),
            ]
        elif spec == PRODUCTS:
            values = [
                self.choice(["Kettle", "Kettle", "Mug, blue", "Bàn phím", "", None]),
                self.choice(
                    [
                        "__unavailable_value",
                        "__unavailable_value",
                        'a "quoted"\nline \\',
                        "",
                        None,
                    ]
                ),
                self.choice([9.99] * 6 + [9.985, 1.005, 12, 99999999.99, None]),
                self.choice([5, 3, 0, 0, -2, -7, 2**31 - 1, -(2**31), None]),
            ]
        else:
            values = [
                self.choice([self.key(ORDERS)] * 12 + [999, None]),
                self.choice([self.key(PRODUCTS)] * 12 + [999, None]),
                self.choice(
                    [9.99, 9.99, 0.125, 1.005, 1234567.9, 99999999.99, 0, None]
                ),
                self.choice([1, 1, 2, 7, 0, -1, 2**31 - 1, None]),
                self.choice([0, 0, 0.1, 0.125, -0.055, 1.5, None]),
            ]
        return dict(zip(spec.columns, [key, *values]))

    def key(self, spec: TableSpec) -> int:
        return (
            self.KEYS[spec][0]
            if self.random() < 1 / 3
            else self.choice(self.KEYS[spec])
        )

    def time(self) -> datetime:
        return datetime.fromisoformat(
            f"2025-{self.choice(self.MOMENTS)}"
        ) + self.choice(self.NUDGES)

    def millis(self) -> object:
        millis = (self.time() - EPOCH) // timedelta(milliseconds=1)
        return self.choice(
            [millis] * 15 + [str(millis), millis + 0.5, "soon", 10**17, None]
        )
