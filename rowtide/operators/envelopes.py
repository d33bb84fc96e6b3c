"""Change envelopes: decoding, classification and encoding. All works alike on batches and streams, with no shuffle.

An envelope is a JSON object `{"before": ROW, "after": ROW, "source": {...}, "op": CODE, "ts_ms": MILLIS}`.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    struct,
    to_json,
    unix_micros,
    unix_millis,
)

from rowtide.functions.json_text import is_valid_object, parse_object, parse_bigint
from rowtide.tables import Field, TableSpec

# The columns that identify a message of a topic, and the same two as they sort messages into log order.
MESSAGE_ID_COLUMNS = ("log_partition", "log_offset")
LOG_ORDER = ("log_offset", "log_partition")

# Operation codes of changes and the labels that they leave in cdc_changed. The fourth code, r, is a read.
OP_LABELS = {"c": "inserted", "u": "updated", "d": "deleted"}
OUTCOMES = (*OP_LABELS.values(), "skipped")

OP_LABEL_EXPR = (
    "CASE op "
    + " ".join(f"WHEN '{op}' THEN '{label}'" for op, label in OP_LABELS.items())
    + " END"
)
IS_CHANGE = "message_class IN ('upsert', 'delete')"
HAS_KEY = "message_class IN ('read', 'upsert', 'delete')"
IS_REJECTED = "message_class IN ('corrupt', 'unrecognised', 'keyless')"
SOURCE_SCHEMA = "source struct<ts_ms: string, lsn: string, txId: string>"

# The first and the last microsecond of the years 1 to 9999. Times outside them are null.
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000
_MAX_TIMESTAMP_MICROS = 253_402_300_799_999_999

_MESSAGE_CLASS_EXPR = """
    CASE WHEN _tombstone THEN 'tombstone'
         WHEN _corrupt THEN 'corrupt'
         WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'unrecognised'
         WHEN _id IS NULL THEN 'keyless'
         WHEN op = 'r' THEN 'read'
         WHEN op = 'd' THEN 'delete'
         ELSE 'upsert'
    END
"""


def envelope_schema(
    spec: TableSpec, type_of: Callable[[Field], str] = attrgetter("wire_type")
) -> str:
    """The schema of a table's envelopes, without their source block."""
    row = ", ".join(f"{field.name}: {type_of(field)}" for field in spec.wire_fields)
    return f"before struct<{row}>, after struct<{row}>, op string, ts_ms string"


def decode(
    messages: DataFrame,
    spec: TableSpec,
    *,
    lenient: bool = False,
    with_source: bool = False,
) -> DataFrame:
    """Adds to each message what its envelope says. No message is dropped and none raises an error.

    `message_class` is tombstone, corrupt, unrecognised, keyless, read, upsert or delete. The other new columns
    are reliable for the last three classes:

    * `before`, `after`, `op`: as sent;
    * `_id`: the primary key, from `before` for a delete and else from `after`;
    * `image`: `after` in the read model's types, null for a delete;
    * `cdc_changed`, `cdc_time`: the change's label (null for a read) and when it was captured;
    * `commit_time`, `lsn`, `tx_id`: its place in the database's own log, if `with_source` is set.

    With `lenient`, a value that does not fit its field becomes null instead of making the message corrupt.
    """
    flaws = [
        "_unreadable",
        *(
            []
            if lenient
            else _overflow_conditions("before", spec)
            + _overflow_conditions("after", spec)
        ),
    ]
    facts = [
        f"{' OR '.join(flaws)} AS _corrupt",
        f"IF(op = 'd', before.{spec.key}, after.{spec.key}) AS _id",
        f"IF(op = 'd', NULL, {_cast_row('after', spec)}) AS image",
        f"{OP_LABEL_EXPR} AS cdc_changed",
        f"{_parse_epoch_millis('ts_ms')} AS cdc_time",
    ]
    if with_source:
        facts += [
            f"{_parse_epoch_millis('source.ts_ms')} AS commit_time",
            f"{parse_bigint('source.lsn')} AS lsn",
            f"{parse_bigint('source.txId')} AS tx_id",
        ]
    return (
        messages.selectExpr("*", _parse_envelope(spec, lenient, with_source))
        .selectExpr("*", "_envelope.*")
        .selectExpr("*", *facts)
        .selectExpr("*", f"{_MESSAGE_CLASS_EXPR} AS message_class")
        .drop(
            "_envelope",
            "_rejected",
            "_unreadable",
            "_tombstone",
            "_corrupt",
            "ts_ms",
            "source",
        )
    )


def decode_operation(
    messages: DataFrame, spec: TableSpec, op: str, *, with_source: bool = False
) -> DataFrame:
    """The decoded changes with one operation code. Messages that nowhere spell the code are not even parsed."""
    text = "CAST(msg_value AS string)"
    candidates = messages.filter(
        rf"""contains({text}, '"{op}"') OR contains({text}, r'"\u{ord(op):04x}"')"""
    )
    return changes(decode(candidates, spec, with_source=with_source)).filter(
        f"op = '{op}'"
    )


def changes(decoded: DataFrame, *, with_reads: bool = False) -> DataFrame:
    """The decoded upserts and deletes, and on request the reads of rows that existed when capture began."""
    return decoded.filter(HAS_KEY if with_reads else IS_CHANGE)


def upserts(decoded: DataFrame) -> DataFrame:
    return decoded.filter("message_class = 'upsert'")


def get_row_images(decoded: DataFrame) -> DataFrame:
    """The decoded messages that show a whole row: reads and upserts."""
    return decoded.filter("message_class IN ('read', 'upsert')")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """The decoded messages that cannot be applied. Tombstones and reads are normal traffic and not among them."""
    return decoded.filter(IS_REJECTED)


def message_outcome() -> Column:
    """One of `OUTCOMES` for a decoded message: its label if it is a change, and else skipped."""
    return expr(f"IF({IS_CHANGE}, cdc_changed, 'skipped')")


def encode(spec: TableSpec, op: str, sent_at: Column) -> list[Column]:
    """The `msg_key` and `msg_value` that announce a table's row as read (r), inserted (c) or updated (u)."""
    if op not in ("r", "c", "u"):
        raise ValueError(f"a whole row is sent with op r, c or u, not {op!r}")
    sent = [
        unix_micros(f.name).alias(f.name) if f.type == "timestamp" else col(f.name)
        for f in spec.fields
    ]
    millis = unix_millis(sent_at).alias("ts_ms")
    envelope = struct(
        lit(None).cast("string").alias("before"),
        struct(*sent).alias("after"),
        struct(millis, lit(spec.name).alias("table")).alias("source"),
        lit(op).alias("op"),
        millis,
    )
    documents = {"msg_key": struct(spec.key), "msg_value": envelope}
    with_nulls = {"ignoreNullFields": "false"}
    return [
        to_json(document, with_nulls).cast("binary").alias(name)
        for name, document in documents.items()
    ]


def message_key(spec: TableSpec) -> Column:
    """The primary key that `msg_key` names, or null. Brokers go by it to place and compact messages."""
    key = spec.field(spec.key)
    return expr(
        f"{parse_object('CAST(msg_key AS string)', f'{key.name} {key.wire_type}')}.{key.name}"
    )


def _parse_envelope(spec: TableSpec, lenient: bool, with_source: bool) -> str:
    """Generates `_envelope`, `_unreadable` and `_tombstone`. A generator is evaluated once, whatever filters follow.

    A message that does not parse cleanly gets a second look that covers only what may reject it: a bad source
    block never does, and in lenient mode nothing but malformed JSON does.
    """
    text = "CAST(msg_value AS string)"
    declared = envelope_schema(spec)
    wanted = f"{declared}, {SOURCE_SCHEMA}" if with_source else declared
    essential = "op string" if lenient else declared
    readable = is_valid_object("parsed")
    if essential != wanted:
        readable = (
            f"IF({readable}, true, {is_valid_object(parse_object(text, essential))})"
        )
    verdict = f"struct(parsed AS _envelope, NOT {readable} AS _unreadable, msg_value IS NULL AS _tombstone)"
    return (
        f"inline(transform(array({parse_object(text, wanted)}), parsed -> {verdict}))"
    )


def _parse_epoch_millis(text: str) -> str:
    in_calendar = f"try_cast({text} AS bigint) BETWEEN {_MIN_TIMESTAMP_MICROS // 1000} AND {_MAX_TIMESTAMP_MICROS // 1000}"
    return f"IF({in_calendar}, timestamp_millis({parse_bigint(text)}), NULL)"


def _stored(row: str, field: Field) -> str:
    """A value as sent, converted to the field's own type; null if it lies outside that type's range."""
    sent = f"{row}.{field.name}"
    if field.type == "timestamp":
        return f"IF({sent} BETWEEN {_MIN_TIMESTAMP_MICROS} AND {_MAX_TIMESTAMP_MICROS}, timestamp_micros({sent}), NULL)"
    if field.type == "float":
        return f"IF(abs({sent}) < float('inf'), {sent}, NULL)"
    return f"try_cast({sent} AS {field.type})" if field.is_decimal else sent


def _cast_row(row: str, spec: TableSpec) -> str:
    return f"struct({', '.join(f'{_stored(row, field)} AS {field.name}' for field in spec.fields)})"


def _overflow_conditions(row: str, spec: TableSpec) -> list[str]:
    """One condition per fractional field that holds if its number is too large. The parser checks integers."""
    fractional = [
        field for field in spec.wire_fields if field.is_decimal or field.type == "float"
    ]
    return [
        f"({row}.{field.name} IS NOT NULL AND {_stored(row, field)} IS NULL)"
        for field in fractional
    ]
