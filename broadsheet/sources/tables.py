"""Parquet tables with atomic writes.

Overwriting a Parquet directory in place loses data if the job fails midway, and the job cannot read
the directory it replaces. Instead, each write goes to a new subdirectory, and a small numbered
commit file then lists the subdirectories that make up the table. Nothing is deleted: superseded
subdirectories are left to the store's retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet.operators.joins import semi_join
from broadsheet.operators.ranking import latest_per_key
from broadsheet.session import materialize, overriding, parallelism
from broadsheet.sources.folders import HadoopFolder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tiered compaction fan-in: this many writes are merged into one, then this many of those, and so on.
WRITES_PER_MERGE = 32

Combine = Callable[[DataFrame], DataFrame]
# Pre-commit validation: receives the rows as written and raises to abort the commit.
Check = Callable[[DataFrame], None]


class BatchId(NamedTuple):
    """Identifies a micro-batch. Each stream numbers its batches from 0."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A table at `path`, optionally partitioned by the date column `divided_by`.

    A write with a `batch_id` is skipped if that batch is already committed, which gives
    `foreachBatch` exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, divided_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.divided_by = divided_by
        self._schema = schema
        self._types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
        }
        self._commits = HadoopFolder(spark, f"{path}/_commits")
        self._last_seen = _Commit()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self._types)

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.version() > 0

    def has_batch(self, batch_id: BatchId | None) -> bool:
        """Return whether `batch_id` is already committed."""
        if batch_id is None:
            return False
        return batch_id.number <= self._current().last_batches.get(batch_id.stream, -1)

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read a snapshot isolated from later writes, optionally only the partitions in `days`."""
        return self._rows_in(self._folders(days))

    def matching(
        self, keys_df: DataFrame, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Semi-join the table with `keys_df`. For a small batch, only matching rows are shuffled."""
        if not (folders := self._folders(days)):
            return self._rows_in(folders)
        return semi_join(self._scan(folders), keys_df, self._current_rows).select(
            *self.columns
        )

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Append `df` and return the rows as written."""
        self._merge_recent_writes()
        return self._rows_in(self._write(df, (), batch_id))

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the table with `df`."""
        self._write(df, self._folders(), batch_id)

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date | None],
        batch_id: BatchId | None = None,
        check: Check | None = None,
    ) -> None:
        """Overwrite the partitions in `days` with `df`, leaving other partitions untouched."""
        self._write(df, self._folders(days), batch_id, check)

    def merge_days(
        self, df: DataFrame, combine: Combine, batch_id: BatchId | None = None
    ) -> None:
        """Rewrite the affected partitions by applying `combine` to their union with `df`."""
        if not self.has_batch(batch_id):
            df = materialize(df.select(*self.columns))
            days = self.days_of(df)
            self.replace_days(combine(self.read(days).unionByName(df)), days, batch_id)

    def days(self) -> set[date | None]:
        """Return the dates for which a partitioned table has rows."""
        values = {folder.rpartition("=")[2] for folder in self._folders()}
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in `df`. Low cardinality makes the collect safe."""
        return [row[0] for row in df.select(self.divided_by).distinct().collect()]

    def compact(self) -> None:
        """Compact the whole table into a few large files."""
        self._merge(self._folders())

    def _merge_recent_writes(self) -> None:
        """Run tiered compaction to limit the directory count, rewriting each row O(log n) times."""
        next_version = self._current().number + 1
        num_writes = 1
        while next_version % (num_writes * WRITES_PER_MERGE) == 0:
            num_writes *= WRITES_PER_MERGE
        if num_writes > 1:
            min_prefix = _folder_prefix(next_version - num_writes + 1)
            self._merge([folder for folder in self._folders() if folder >= min_prefix])

    def _merge(self, folders: Sequence[str]) -> None:
        self._write(self._rows_in(folders).hint("rebalance"), folders, batch_id=None)

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        df = self._scan(folders)
        return (self._current_rows(df) if len(folders) > 1 else df).select(
            *self.columns
        )

    def _current_rows(self, unmerged_df: DataFrame) -> DataFrame:
        return unmerged_df

    def _current(self) -> _Commit:
        # Commit numbers are contiguous, so a galloping search finds the latest without a listing.
        version, step = self._last_seen.number, 1
        while step:
            if self._commits.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._last_seen.number:
            self._last_seen = _Commit(
                **json.loads(self._commits.read(f"{version}.json"))
            )
        return self._last_seen

    def _folders(self, days: Iterable[date | None] | None = None) -> list[str]:
        folders = self._current().folders
        if days is None:
            return folders
        partitions = {f"{self.divided_by}={day or _NULL_PARTITION}" for day in days}
        return [folder for folder in folders if folder.partition("/")[2] in partitions]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(f"{self._schema}, write string")
        paths = (f"{self.path}/{folder}" for folder in folders)
        with overriding(self.spark, listing_settings(self.spark)):
            return reader.option("basePath", self.path).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        superseded: Collection[str],
        batch_id: BatchId | None,
        check: Check | None = None,
    ) -> list[str]:
        if self.has_batch(batch_id):
            return []
        prev_commit = self._current()
        folder = _folder_prefix(prev_commit.number + 1) + uuid.uuid4().hex[:8]
        df = df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self._types.items())
        )
        if self.divided_by:
            # Rebalancing writes one file per small partition and splits large ones across several.
            writer = df.hint("rebalance", self.divided_by).write.partitionBy(
                self.divided_by
            )
            writer.parquet(f"{self.path}/{folder}")
            partitions = HadoopFolder(self.spark, f"{self.path}/{folder}").names(
                f"{self.divided_by}=*"
            )
            added = [f"{folder}/{partition}" for partition in partitions]
        else:
            df.write.parquet(f"{self.path}/{folder}")
            added = [folder]
        if check:
            check(self._scan(added))
        folders = sorted({*prev_commit.folders, *added}.difference(superseded))
        last_batches = prev_commit.last_batches | dict([batch_id] if batch_id else [])
        self._commit(_Commit(prev_commit.number + 1, folders, last_batches))
        return added

    def _commit(self, commit: _Commit) -> None:
        self._commits.publish(f"{commit.number}.json", json.dumps(asdict(commit)))
        self._last_seen = commit


class KeyedTable(Table):
    """A merge-on-read table with one row per `key`.

    Upserts append only the changed rows, so their cost scales with the change, not the table. Reads
    keep the latest row per key, unless `combine` is given to reduce each key's rows to one. Its
    result must not depend on row order or batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Combine | None = None,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine or (lambda df: latest_per_key(df, key, ["write"]))

    def upsert(self, df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the rows as written."""
        return self.append(df, batch_id)

    def _current_rows(self, unmerged_df: DataFrame) -> DataFrame:
        return self._combine(unmerged_df)


def _folder_prefix(commit_number: int) -> str:
    return f"write={commit_number:010d}-"


def listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that list many paths with one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark)
    }
