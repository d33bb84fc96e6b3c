"""Job configuration: sources, sinks and run mode."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from rowtide.sources.snapshots import JdbcSnapshots, ParquetSnapshots
from rowtide.sources.topics import KafkaTopics, ParquetTopics
from rowtide.store.collection import Rules
from rowtide.store.mirror import MongoMirror
from rowtide.store.versions import RETENTION_HOURS
from rowtide.tables import TABLES, Field, TableSpec


@dataclass(frozen=True)
class Settings:
    """Source, storage and run mode settings for a job.

    * `store`: the shared folder for collections, feeds, views and checkpoints. If None, every job starts from
      scratch in a new folder under `spark.checkpoint.dir`.
    * `mirror`: a MongoDB database to which all collection writes are replicated.
    * `rules`: how streams, merges and repairs apply changes to the stored collections and views.
    * `drain`: stop streams once they have processed the data available at startup. Otherwise they run as services,
      with a micro-batch every `trigger_interval`.
    * `retention_hours`: how long a stream retains superseded files, which limits how long a read may take.
    * `peek`: read-only mode, in which a streaming job returns its stored output without starting a stream. Use it
      to query the results of a running service.
    * `read_from_store`: reports read the stored collections instead of replaying the topics over the snapshots.
    * `read_decoded`: batch jobs read the decoded log maintained by `decode_topics` instead of parsing the topics.
    * `tables`: the captured tables, which are loaded, replicated, audited and monitored together.
    * `extra_fields`: per table, the names and types of source columns to replicate besides the declared ones.
    """

    snapshots: ParquetSnapshots | JdbcSnapshots
    topics: ParquetTopics | KafkaTopics
    store: str | None = None
    mirror: MongoMirror | None = None
    rules: Rules = Rules()
    drain: bool = True
    trigger_interval: str = "10 seconds"
    retention_hours: float = RETENTION_HOURS
    peek: bool = False
    read_from_store: bool = False
    read_decoded: bool = False
    tables: tuple[TableSpec, ...] = TABLES
    extra_fields: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def for_folder(cls, path: str | os.PathLike, **overrides) -> Settings:
        """Create settings for a folder that contains both the snapshots and the topics as Parquet."""
        return cls(
            ParquetSnapshots(os.fspath(path)),
            ParquetTopics(os.fspath(path)),
            **overrides,
        )


# The argument every job takes after the Spark session: settings, or a folder path for `Settings.for_folder`.
Setup = Settings | str | os.PathLike


def load_settings(path: str | os.PathLike) -> Settings:
    """Load settings from a TOML file, expanding `${NAME}` environment variable references."""
    return parse_settings(
        _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    )


def parse_settings(config: Mapping) -> Settings:
    """Build settings from a mapping with the same structure as the TOML file."""
    values = dict(config)
    if not values.keys() >= {"snapshots", "topics"}:
        raise ValueError("the settings need the sections [snapshots] and [topics]")
    snapshots = values.pop("snapshots")
    topics = values.pop("topics")
    mirror = values.pop("mirror", None)
    extra_tables = tuple(
        _table(name, **table_config)
        for name, table_config in values.pop("tables", {}).items()
    )
    return Settings(
        snapshots=(
            ParquetSnapshots(**snapshots)
            if "path" in snapshots
            else JdbcSnapshots(**snapshots)
        ),
        topics=ParquetTopics(**topics) if "path" in topics else KafkaTopics(**topics),
        mirror=MongoMirror(**mirror) if mirror else None,
        rules=Rules(**values.pop("rules", {})),
        tables=TABLES + extra_tables,
        **values,
    )


def _table(
    name: str, key: str, fields: Mapping[str, str], source: str | None = None
) -> TableSpec:
    if any(spec.name == name for spec in TABLES):
        raise ValueError(
            f"{name} is declared already; add columns to it under [extra_fields.{name}]"
        )
    return TableSpec(
        name,
        key,
        tuple(Field(*field_def) for field_def in fields.items()),
        source=source,
    )


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {name: _expand_env_vars(item) for name, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(match: re.Match) -> str:
    if match[1] not in os.environ:
        raise ValueError(
            f"the settings use the environment variable {match[1]}, which is not set"
        )
    return os.environ[match[1]]
