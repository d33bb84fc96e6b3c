"""Test the decoder against a pure-Python reference implementation on deliberately corrupted messages."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import expr, unix_millis

from rowtide import PRODUCTS
from rowtide.functions.json_text import evaluate_once, object_shape, shape_members
from rowtide.operators.envelopes import decode
from tests.shop_data import make_message, make_message_df

ROW = '{"product_id":7,"name":"B\\"à\\u006e","description":null,"price":1.25,"stock_quantity":-3,"tags":[1,{"a":2}]}'
SOURCE = '{"ts_ms":1740787200000,"table":"products","txId":12,"lsn":345}'
VALID_ENVELOPES = [
    f'{{"before":null,"after":{ROW},"source":{SOURCE},"op":"u","ts_ms":1740787200123,"transaction":null}}',
    f'{{"op":"d","ts_ms":"5","source":{SOURCE},"after":null,"before":{ROW}}}',
]
VALUES = [
    '"7"',
    '""',
    "7.5",
    "1e2",
    "-0",
    "07",
    "99999999.995",
    "3000000000",
    "1e400",
    "NaN",
    "null",
    "true",
    "[]",
]
VALUES += [
    "{}",
    '[{"product_id":9}]',
    '{"product_id":9,"op":"c","price":{"a":[]}}',
    "[[1],2]",
    "9" * 25,
]
INTEGER_BITS = {"product_id": 64, "stock_quantity": 32}
MESSAGE_CLASS_BY_OP = {"r": "read", "c": "upsert", "u": "upsert", "d": "delete"}


def generate_corrupted_messages() -> list[bytes]:
    """Generate every truncation, single-byte deletion and value substitution of the valid envelopes.

    A random sample of the substitutions is also mutated again by truncation, byte insertion or another substitution.
    """
    rng, variants = Random(2), set()

    def substitute_values(text: str) -> list[str]:
        matches = re.finditer(
            r'(?<=":)(null|-?[0-9.]+|"\w*"|\{"ts_ms[^}]*\}|\{"product_id":7.*?\]\})',
            text,
        )
        return [
            text[: match.start()] + value + text[match.end() :]
            for match in matches
            for value in VALUES
        ]

    for text in VALID_ENVELOPES:
        raw, substituted = text.encode(), [
            variant.encode() for variant in substitute_values(text)
        ]
        variants |= {raw[:i] for i in range(len(raw) + 1)} | {
            raw[:i] + raw[i + 1 :] for i in range(len(raw))
        }
        variants |= set(substituted)
        for base in rng.choices(substituted, k=1000):
            i, byte = rng.randrange(len(base)), bytes([rng.choice(b'{}[]",: \n\\0x')])
            variants |= {
                base[:i],
                base[:i] + byte + base[i:],
                rng.choice(substitute_values(base.decode())).encode(),
            }
    return sorted(variants)


def refuse(constant: str):
    raise ValueError(constant)


def coerce_numeric_field(name: str, value, lenient: bool):
    """Coerce a value to the numeric field's storage type. Return None if it has the wrong type or is out of range."""
    if name in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[name] - 1)
        return value if type(value) is int and -limit <= value < limit else None
    if type(value) not in (int, Decimal):
        return None
    if lenient:
        return float(value) if abs(value) < 3.4e38 else None
    return (
        Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(value) < Decimal("99999999.995")
        else None
    )


def to_int_or_none(value) -> int | None:
    is_bigint = (
        type(value) in (int, str)
        and re.fullmatch("-?[0-9]+", str(value))
        and abs(int(value)) < 2**63
    )
    return int(value) if is_bigint else None


def parsed(raw: bytes) -> dict | None:
    decoder = json.JSONDecoder(parse_float=Decimal, parse_constant=refuse)
    try:
        event, _ = decoder.raw_decode(raw.decode(errors="replace").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return event if isinstance(event, dict) else None


def reference_decode(raw: bytes, lenient: bool) -> dict:
    event = parsed(raw)
    if event is None:
        return {"message_class": "corrupt"}
    images = {}
    for side in ("before", "after"):
        row = event.get(side) if isinstance(event.get(side), dict) else {}
        images[side] = {
            name: coerce_numeric_field(name, row.get(name), lenient)
            for name in (*INTEGER_BITS, "price")
        }
        coercion_failed = any(
            value is None and row.get(name) is not None
            for name, value in images[side].items()
        )
        if not lenient and (
            coercion_failed or not isinstance(event.get(side), dict | None)
        ):
            return {"message_class": "corrupt"}
    if event.get("op") not in list(MESSAGE_CLASS_BY_OP):
        return {"message_class": "unrecognised"}
    key = images["before" if event["op"] == "d" else "after"]["product_id"]
    if key is None:
        return {"message_class": "keyless"}
    source = event["source"] if isinstance(event.get("source"), dict) else {}
    image = (
        {}
        if event["op"] == "d"
        else {name: images["after"][name] for name in ("price", "stock_quantity")}
    )
    metadata = {
        "millis": to_int_or_none(event.get("ts_ms")),
        "lsn": to_int_or_none(source.get("lsn")),
        "tx_id": to_int_or_none(source.get("txId")),
    }
    return {
        "message_class": MESSAGE_CLASS_BY_OP[event["op"]],
        "_id": key,
        **metadata,
        **image,
    }


@pytest.mark.parametrize(
    "with_source", [False, True], ids=["without source", "with source"]
)
@pytest.mark.parametrize("lenient", [False, True], ids=["strict", "lenient"])
def test_decode_matches_reference_on_corrupted_messages(spark, lenient, with_source):
    values = generate_corrupted_messages()
    messages = make_message_df(
        spark, [make_message(offset, value) for offset, value in enumerate(values)]
    )
    spec = PRODUCTS.with_float_decimals() if lenient else PRODUCTS
    decoded = decode(messages, spec, lenient=lenient, with_source=with_source)
    rows = (
        decoded.select("*", "image.*", unix_millis("cdc_time").alias("millis"))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(values)
    mismatches = []
    for row in rows:
        expected = {
            name: value
            for name, value in reference_decode(row["msg_value"], lenient).items()
            if name in row
        }
        actual = {name: row[name] for name in expected}
        if actual != (pytest.approx(expected) if lenient else expected):
            mismatches.append((row["msg_value"], actual, expected))
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(rows)}, such as {min(mismatches, key=lambda case: len(case[0]))}"


def test_fields_and_types_are_inferred_only_from_well_formed_messages(spark):
    json_types = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        Decimal: "number",
        str: "string",
        list: "array",
    }
    messages = make_message_df(
        spark,
        [
            make_message(offset, value)
            for offset, value in enumerate(generate_corrupted_messages())
        ],
    )
    shapes = messages.withColumn(
        "shape", expr(evaluate_once(object_shape("CAST(msg_value AS string)", "after")))
    )
    for raw, members in shapes.selectExpr(
        "msg_value", shape_members("shape")
    ).collect():
        after = (parsed(raw) or {}).get("after")
        after_fields = after.items() if isinstance(after, dict) else []
        expected = {
            name: json_types.get(type(value), "object") for name, value in after_fields
        }
        assert {
            member.name: member.json_type for member in members or []
        } == expected, raw
