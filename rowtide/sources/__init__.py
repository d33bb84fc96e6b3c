"""Readers for table snapshots (Parquet, JDBC) and change topics (Parquet, Kafka)."""
