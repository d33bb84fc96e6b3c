"""Schema definitions for the CDC source tables. One spec per table drives decoding, replay, storage and validation."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

# The Spark SQL types that envelopes can be decoded to.
_SUPPORTED_TYPE_PATTERN = re.compile(
    r"string|boolean|smallint|int|bigint|float|double|timestamp|decimal\(\d+, ?\d+\)"
)


@dataclass(frozen=True)
class Field:
    """A source column, with its Spark SQL type in the read model and its source database constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None

    def __post_init__(self):
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"a field's name may hold only letters, digits and underscores, not {self.name!r}"
            )
        if not _SUPPORTED_TYPE_PATTERN.fullmatch(self.type):
            raise ValueError(
                f"field {self.name} has the type {self.type!r}, which cannot be decoded"
            )

    @property
    def is_text(self) -> bool:
        return self.type == "string"

    @property
    def is_decimal(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def wire_type(self) -> str:
        """The serialised type in an envelope: timestamps are epoch microseconds and decimals are doubles."""
        if self.type == "timestamp":
            return "bigint"
        return "double" if self.is_decimal else self.type


@dataclass(frozen=True)
class TableSpec:
    """A CDC source table's name, single-column integer primary key and declared fields.

    `checked_only` lists declared fields that a job does not use but still parses to detect corrupt messages.
    `source` names the table that supplies the snapshot and topic, if it differs from `name`.
    """

    name: str
    key: str
    fields: tuple[Field, ...]
    checked_only: tuple[Field, ...] = ()
    source: str | None = None

    def __post_init__(self):
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(
                f"{self.name} declares a field twice: {', '.join(self.columns)}"
            )
        if self.key not in self.columns or self.field(self.key).type not in (
            "smallint",
            "int",
            "bigint",
        ):
            raise ValueError(
                f"the key of {self.name}, {self.key}, must be one of its integer fields"
            )

    @property
    def source_name(self) -> str:
        return self.source or self.name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The columns other than the primary key."""
        return [name for name in self.columns if name != self.key]

    @property
    def long_texts(self) -> list[str]:
        """The unbounded text columns, whose values the source may omit from an update."""
        return [
            field.name
            for field in self.fields
            if field.is_text and not field.max_length
        ]

    @property
    def wire_fields(self) -> tuple[Field, ...]:
        """The fields that must be parsed from an envelope."""
        return self.fields + self.checked_only

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise KeyError(f"{self.name} declares no field {name!r}")

    def only(self, *names: str) -> TableSpec:
        """Return a spec pruned to the primary key and the named fields, to reduce parsing and shuffling."""
        selected_fields = {self.field(name) for name in (self.key, *names)}
        return replace(
            self,
            fields=tuple(field for field in self.fields if field in selected_fields),
            checked_only=tuple(
                field
                for field in self.wire_fields
                if field not in selected_fields and not field.is_text
            ),
        )

    def widened(self, *fields: Field) -> TableSpec:
        """Return a spec extended with columns that were added to the source schema."""
        return replace(self, fields=self.fields + fields)

    def with_float_decimals(self) -> TableSpec:
        """Return a spec with decimal fields typed as 32-bit floats, for consumers that expect floats."""
        return replace(
            self,
            fields=tuple(
                replace(f, type="float") if f.is_decimal else f for f in self.fields
            ),
        )


# The web shop's tables, with the source database's NOT NULL and length constraints.
ORDERS = TableSpec(
    "orders",
    key="order_id",
    fields=(
        Field("order_id", "bigint", required=True),
        Field("customer_name", "string", required=True, max_length=100),
        Field("address", "string", required=True, max_length=100),
        Field("phone", "string", required=True, max_length=10),
        Field("order_date", "timestamp"),
        Field("status", "string", max_length=50),
    ),
)
PRODUCTS = TableSpec(
    "products",
    key="product_id",
    fields=(
        Field("product_id", "bigint", required=True),
        Field("name", "string", required=True, max_length=100),
        Field("description", "string"),
        Field("price", "decimal(10,2)", required=True),
        Field("stock_quantity", "int", required=True),
    ),
)
LINES = TableSpec(
    "order_details",
    key="order_detail_id",
    fields=(
        Field("order_detail_id", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("unit_price", "float", required=True),
        Field("quantity", "int", required=True),
        Field("discount", "float", required=True),
    ),
)
TABLES = (ORDERS, PRODUCTS, LINES)
