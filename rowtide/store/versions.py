"""A versioned Parquet table. Each write commits a whole new subdirectory, so readers never see a partial write."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.store import files

# Glob for the success markers that Spark writes to committed parts, relative to the table directory.
SUCCESS_MARKER_GLOB = "/{base,delta}-*/_SUCCESS"

# How long superseded parts are retained for in-flight readers, unless overridden in the settings.
RETENTION_HOURS = 6
RETENTION = timedelta(hours=RETENTION_HOURS)

WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
# Lookups read whole Parquet pages, so keep them small. The default row limit is 100 times larger.
LOOKUP_OPTIONS = WRITE_OPTIONS | {"parquet.page.row.count.limit": 200}

_PART_NAME_PATTERN = re.compile(r"(base|delta)-\d+-\d+-\w+")


class ConcurrentWriteError(RuntimeError):
    """Another job committed the same table version first. This write was rolled back and is safe to retry."""


@dataclass(frozen=True)
class Part:
    """A subdirectory holding table versions `first` through `last`. A base part supersedes all older parts."""

    kind: str
    first: int
    last: int
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.first:010d}-{self.last:010d}-{self.attempt}"

    @classmethod
    def named(cls, name: str) -> Part:
        kind, first, last, attempt = name.split("-")
        return cls(kind, int(first), int(last), attempt)


class VersionedTable:
    """A table stored as a base followed by deltas. A part is committed once Spark writes its `_SUCCESS` marker.

    Supports one writer at a time and any number of readers. A conflicting write fails instead of being silently lost.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._options = WRITE_OPTIONS
        # Maps each part written by this instance to the time it was first seen to be superseded.
        self._written: dict[Part, float | None] = {}

    @property
    def version(self) -> int:
        """The current version, which increases with every write, or 0 if the table has never been written."""
        return max((part.last for part in self.parts()), default=0)

    @property
    def origin(self) -> int:
        """The version at which the table was last overwritten by `replace`, or 0 if it never was."""
        parts = self.parts()
        return parts[0].first if parts and parts[0].kind == "base" else 0

    def parts(self) -> list[Part]:
        """Return the active parts that make up the current snapshot, oldest first."""
        active_parts: list[Part] = []
        for part in sorted(
            self._listed_parts(),
            key=lambda part: (-part.last, part.first, part.attempt),
        ):
            is_candidate = not active_parts or (
                active_parts[0].kind != "base" and part.last < active_parts[0].first
            )
            if is_candidate and self._is_complete(part):
                active_parts.insert(0, part)
        return active_parts

    def read(self) -> DataFrame:
        return self._scan(self.parts())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Readers see the previous snapshot until the write commits."""
        version = self.version + 1
        self._advance(df, "base", version, version)

    def superseded(self) -> list[str]:
        """Return the directories of committed parts that are no longer in the current snapshot."""
        inactive_parts = set(self._listed_parts()) - set(self.parts())
        return sorted(
            self._folder(part) for part in inactive_parts if self._is_complete(part)
        )

    def release(self, retention: timedelta = RETENTION) -> None:
        """Delete the parts this instance wrote once it has seen them superseded for at least `retention`.

        Parts written by other runs are left for the operator to clean up.
        """
        active_parts, now = self.parts(), monotonic()
        for part in self._written.keys() - active_parts:
            superseded_at = self._written[part] = self._written[part] or now
            if now - superseded_at >= retention.total_seconds():
                files.remove(self.spark, self._folder(part))
                del self._written[part]

    def _folder(self, part: Part) -> str:
        return f"{self.path}/{part.name}"

    def _listed_parts(self) -> list[Part]:
        return [
            Part.named(name)
            for name in files.list_folder(self.spark, self.path)
            if _PART_NAME_PATTERN.fullmatch(name)
        ]

    def _is_complete(self, part: Part) -> bool:
        return part in self._written or files.exists(
            self.spark, f"{self._folder(part)}/_SUCCESS"
        )

    def _scan(self, parts: list[Part]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *[self._folder(part) for part in parts]
        )
        return df if parts else df.limit(0)

    def _advance(self, df: DataFrame, kind: str, first: int, last: int) -> None:
        """Write the new version `last`, rolling it back if another writer has committed the same version."""
        new_part = self._write(df, kind, first, last)
        conflicts = [
            part
            for part in self._listed_parts()
            if part != new_part and part.first <= last <= part.last
        ]
        if any(map(self._is_complete, conflicts)):
            files.remove(self.spark, self._folder(new_part))
            raise ConcurrentWriteError(
                f"another job has written version {last} of {self.path}"
            )

    def _write(self, df: DataFrame, kind: str, first: int, last: int) -> Part:
        part = Part(kind, first, last, uuid4().hex[:12])
        df.write.options(**self._options).parquet(self._folder(part))
        self._written[part] = None
        return part
