"""Tests for decoding individual messages. The malformed messages are synthetic."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, unix_millis

from rowtide import LINES, ORDERS, PRODUCTS
from rowtide.functions.json_text import object_shape, shape_members
from rowtide.operators.envelopes import changes, decode, decode_operation
from rowtide.operators.repair import repair_messages
from tests.comparison import assert_same
from tests.shop_data import envelope, make_message, make_message_df

EXPECTED_CLASSES = {
    None: "tombstone",
    b"": "corrupt",
    b" ": "corrupt",
    b"null": "corrupt",
    b"{not json": "corrupt",
    b"{'op':'c','after':{'product_id':1}}": "corrupt",
    b'[{"op":"c","after":{"product_id":1}}]': "corrupt",
    b'{"op":"c","after":{"product_id":1},"source":{"lsn":': "corrupt",
    b'{"op":"c","after":{"product_id":1,"name":"B\xc3': "corrupt",
    b'{"op":"c","after":5}': "corrupt",
    b'{"op":"c","after":""}': "corrupt",
    b'{"op":"c","after":{"product_id":1},"before":[]}': "corrupt",
    b'{"op":"c","after":{"product_id":"1"}}': "corrupt",
    b'{"op":"c","after":{"product_id":1.0}}': "corrupt",
    b'{"op":"c","after":{"product_id":1e2}}': "corrupt",
    b'{"op":"c","after":{"product_id":9223372036854775808}}': "corrupt",
    b'{"op":"c","after":{"product_id":1,"price":"12.5"}}': "corrupt",
    b'{"op":"c","after":{"product_id":1,"price":"NaN"}}': "corrupt",
    b'{"op":"c","after":{"product_id":1,"price":99999999.995}}': "corrupt",
    b'{"op":"c","after":{"product_id":1,"price":1e999}}': "corrupt",
    b'{"op":"c","after":{"product_id":1,"stock_quantity":2147483648}}': "corrupt",
    b'{"op":"c","after":{"product_id":1,"stock_quantity":true}}': "corrupt",
    b'{"op":"d","before":{"product_id":1,"price":1e12}}': "corrupt",
    b'{"op":"x","after":{"product_id":"1"}}': "corrupt",
    b"{}": "unrecognised",
    b'{"op":"C","after":{"product_id":1}}': "unrecognised",
    b'{"op":"u ","after":{"product_id":1}}': "unrecognised",
    b'{"op":1,"after":{"product_id":1}}': "unrecognised",
    b'{"OP":"c","after":{"product_id":1}}': "unrecognised",
    b'{"schema":{},"payload":{"op":"c","after":{"product_id":1}}}': "unrecognised",
    b'{"op":"u","before":{"product_id":1},"after":null}': "keyless",
    b'{"op":"d","before":null,"after":{"product_id":1}}': "keyless",
    b'{"op":"r","after":{"name":"Mug"}}': "keyless",
    b'{"op":"r","after":{"product_id":1}}': "read",
    b'{"op":"d","before":{"product_id":1,"name":"","price":0.0}}': "delete",
    b'{"op":"u","after":{"product_id":9223372036854775807,"price":9.999999999E7}}': "upsert",
    b' {\n "after" : {"product_id": 1, "weight_g": "heavy"}, "op": "\\u0063"} trailing junk': "upsert",
    b'{"op":"c","after":{"product_id":1,"name":{"en":"Mug"}},"source":5,"ts_ms":[]}': "upsert",
    b'{"op":"c","after":{"product_id":1},"_rejected":"a member that the parser must not mistake"}': "upsert",
}


def decoded(spark, values, spec, **options) -> list[dict]:
    messages = make_message_df(
        spark, [make_message(offset, value) for offset, value in enumerate(values)]
    )
    return decode(messages, spec, **options).orderBy("log_offset").toArrow().to_pylist()


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "spec", [PRODUCTS, PRODUCTS.only()], ids=["all fields", "key only"]
)
@pytest.mark.parametrize("with_source", [False, True])
def test_message_class_is_independent_of_selected_fields(spark, spec, with_source):
    rows = decoded(spark, EXPECTED_CLASSES, spec, with_source=with_source)
    assert {row["msg_value"]: row["message_class"] for row in rows} == EXPECTED_CLASSES


@pytest.mark.parametrize("op", ["c", "u", "d"])
def test_decode_operation_matches_filtered_full_decode(spark, op):
    messages = make_message_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(EXPECTED_CLASSES)],
    )
    assert_same(
        decode_operation(messages, PRODUCTS, op),
        changes(decode(messages, PRODUCTS)).filter(col("op") == op),
    )


def test_timestamps_require_in_range_integer_milliseconds(spark):
    expected = {
        1740787200123: utc(2025, 3, 1, 0, 0, 0, 123000),
        "1740787200124": utc(2025, 3, 1, 0, 0, 0, 124000),
        -1: utc(1969, 12, 31, 23, 59, 59, 999000),
        253402300799999: utc(9999, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys(
            [253402300800000, 2**63 - 1, 2**70, 1.5, " 5", "5\n", "soon", "", None]
        ),
    }
    values = [
        envelope("c", {"order_id": 1}, ts_ms=ts_ms, source={"ts_ms": ts_ms})
        for ts_ms in expected
    ]
    rows = decoded(spark, values, ORDERS, with_source=True)
    assert (
        [row["cdc_time"] for row in rows]
        == [row["commit_time"] for row in rows]
        == list(expected.values())
    )
    assert {row["message_class"] for row in rows} == {"upsert"}


def test_order_dates_preserve_microsecond_precision(spark):
    dates = (1741207646520523, 2**62)
    values = [
        envelope("c", {"order_id": 1, "order_date": micros, "phone": 912})
        for micros in dates
    ]
    images = [row["image"] for row in decoded(spark, values, ORDERS)]
    assert [image["order_date"] for image in images] == [
        utc(2025, 3, 5, 20, 47, 26, 520523),
        None,
    ]
    assert images[0]["phone"] == "912"


def test_prices_are_rounded_half_up_to_cents(spark):
    values = [
        envelope("c", {"product_id": 1, "price": price})
        for price in (1.005, -1.005, 19.989, 28000000.01, 7)
    ]
    prices = [row["image"]["price"] for row in decoded(spark, values, PRODUCTS)]
    assert prices == [
        Decimal(text) for text in ("1.01", "-1.01", "19.99", "28000000.01", "7.00")
    ]


def test_float_overflow_is_classified_as_corrupt(spark):
    values = [
        envelope("c", {"order_detail_id": 1, "unit_price": price})
        for price in (3e38, 4e38)
    ]
    assert [row["message_class"] for row in decoded(spark, values, LINES)] == [
        "upsert",
        "corrupt",
    ]


def test_lenient_decoding_nulls_type_mismatches_but_rejects_malformed_json(spark):
    values = [
        envelope(
            "u", {"product_id": 1, "price": "AfQ=", "name": "Mug", "stock_quantity": 4}
        ),
        {
            "op": "u",
            "before": 5,
            "after": {"stock_quantity": 1.5, "price": 0.5, "product_id": 2},
        },
        envelope("u", {"product_id": "3"}),
        b'{"op":"c","after":{"product_id":4},"source":{"lsn":',
    ]
    rows = decoded(spark, values, PRODUCTS.with_float_decimals(), lenient=True)
    assert [row["message_class"] for row in rows] == [
        "upsert",
        "upsert",
        "keyless",
        "corrupt",
    ]
    assert [list(row["image"].values()) for row in rows[:2]] == [
        [1, "Mug", None, None, 4],
        [2, None, None, 0.5, None],
    ]


def test_repair_only_unwraps_payloads_and_unquotes_numbers(spark):
    fixable = envelope(
        "u",
        {
            "product_id": 1,
            "name": '"price":"1"',
            "price": "-007.505",
            "stock_quantity": "12",
        },
        ts_ms=5,
    )
    unfixable = [
        envelope("u", {"product_id": "1"}),
        envelope("u", {"product_id": 1, "stock_quantity": "1.0"}),
        envelope("u", {"product_id": 1, "stock_quantity": "2147483648"}),
        envelope("u", {"product_id": 1, "price": "1e2"}),
        envelope("u", {"product_id": 1, "price": "100000000"}),
        envelope("u", {"product_id": 1, "price": "AfQ=", "stock_quantity": "1"}),
        {"op": "x", "payload": fixable},
        {"payload": '{"op":"u","after":{"product_id":1}}'},
        {"payload": {"payload": fixable}},
        b'{"payload":{"op":"u","after":{"product_id":1}},"schema":{"type":',
    ]
    values = [fixable, {"schema": {}, "payload": fixable}, *unfixable]
    messages = make_message_df(
        spark, [make_message(offset, value) for offset, value in enumerate(values)]
    )
    df = decode(
        repair_messages(messages, PRODUCTS, ["price", "stock_quantity"]), PRODUCTS
    ).filter("message_class = 'upsert'")
    assert sorted(
        df.select("log_offset", "image.*", unix_millis("cdc_time")).collect()
    ) == [
        (offset, 1, '"price":"1"', None, Decimal("-7.51"), 12, 5) for offset in (0, 1)
    ]


def test_member_types_distinguish_quoted_values_and_use_last_duplicate_key(spark):
    long_text = '\\"' * 50_000
    expected = {
        '{"after":{"a":1,"b":"1","c":null,"d":false,"e":[1],"f":{"x":1,"x":2},"g":-2.5,"":"{"}} junk': {
            **{"a": "number", "b": "string", "c": "null", "d": "boolean"},
            **{"e": "array", "f": "object", "g": "number", "": "string"},
        },
        '{"after":{"a":1,"A":true,"\\u0061":"\\\\"}}': {"a": "string", "A": "boolean"},
        f'{{"after":{{"long":"{long_text}"}}}}': {"long": "string"},
        '{"after":{}}': {},
        '{"after":5}': {},
        '{"after":{"a":1},"source":{"lsn":': {},
        '{"payload":{"after":{"a":1}}}': {},
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    shapes = df.withColumn("shape", expr(object_shape("text", "after")))
    rows = shapes.selectExpr("text", shape_members("shape")).collect()
    assert {
        text: {member.name: member.json_type for member in members or []}
        for text, members in rows
    } == expected
