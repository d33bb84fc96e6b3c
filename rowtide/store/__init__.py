"""Storage layer: Parquet folders on shared storage, and an optional MongoDB mirror of the collections."""
