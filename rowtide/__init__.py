"""Change-data-capture replication and read-side analytics on Spark."""

from rowtide.settings import Settings, load_settings
from rowtide.shop import Shop
from rowtide.store.collection import Rules
from rowtide.tables import LINES, ORDERS, PRODUCTS, TABLES, Field, TableSpec

__all__ = [
    "LINES",
    "ORDERS",
    "PRODUCTS",
    "TABLES",
    "Field",
    "Rules",
    "Settings",
    "Shop",
    "TableSpec",
    "load_settings",
]
