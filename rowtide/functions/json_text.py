"""Strict JSON parsing that flags malformed input instead of raising an error.

These functions take and return SQL expression strings. The decoder is rebuilt for every micro-batch, and building
it from strings takes a few JVM calls instead of a thousand.
"""

from __future__ import annotations

_OPTIONS = """map(
    'columnNameOfCorruptRecord', '_rejected', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'
)"""
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_object(text: str, schema: str) -> str:
    """Parse a JSON object using `schema`. Members with the wrong type become null; see `is_valid_object`."""
    return f"from_json({text}, '{schema}, _rejected string', {_OPTIONS})"


def is_valid_object(parsed: str) -> str:
    """Check that a `parse_object` result came from a well-formed object with no type mismatches."""
    return f"({parsed} IS NOT NULL AND {parsed}._rejected IS NULL)"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap `value` in a single-row generator so the optimizer can't inline it into every filter that uses it."""
    return f"explode(array({value}))"


def parse_bigint(text: str) -> str:
    """Parse decimal digits with an optional minus sign as a bigint. Return null for any other input."""
    return rf"IF({text} RLIKE r'\A-?[0-9]+\z', try_cast({text} AS bigint), NULL)"


def object_shape(text: str, member: str) -> str:
    """Return the member names and value types of the object at the top-level `member`, or null if there is none.

    The result is a compact grouping key; use `shape_members` to expand it. Spark parses 12 and "12" to the same
    string, so every string token is first prefixed with `s`. A value's first character then identifies its type.
    """
    tagged_json = f"""regexp_replace({text}, r'{_STRING_TOKEN}', '"s$1"')"""
    member_map = f"document.s{member}"
    type_codes = f"array_join(transform(map_values({member_map}), value -> left(value, 1)), '', 'n')"
    shape = f"struct(map_keys({member_map}) AS names, translate({type_codes}, '-123456789f', '0000000000t') AS kinds)"
    document = parse_object(tagged_json, f"s{member} map<string, string>")
    return let(
        "document",
        document,
        f"IF({is_valid_object('document')} AND {member_map} IS NOT NULL, {shape}, NULL)",
    )


def shape_members(shape: str) -> str:
    """Expand an `object_shape` into an array of (name, json_type), keeping the last occurrence of each name."""
    json_types = "map('n', 'null', 't', 'boolean', '0', 'number', 's', 'string', '[', 'array', '{', 'object')"
    member = f"struct(substr(tagged, 2) AS name, i, {json_types}[substr({shape}.kinds, i + 1, 1)] AS json_type)"
    sorted_members = f"sort_array(transform({shape}.names, (tagged, i) -> {member}))"
    return let(
        "members",
        sorted_members,
        "filter(members, (member, i) -> NOT member.name <=> get(members, i + 1).name)",
    )
