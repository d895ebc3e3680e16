"""Parquet tables with atomic writes.

Plain Parquet has no MERGE, and overwriting a folder in place would expose partial writes. Each
write therefore goes to a new folder under `<table>/data` and becomes visible once the next version
under `<table>/commits` lists it. An interrupted job leaves the table unchanged, and if two writers
start from the same version, only the first commit succeeds. Files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructField, StructType

from funnelhouse.operators.merging import (
    TOMBSTONE_COLUMN,
    merge_layers_by_key,
    require_unique,
    align_to_schema,
    drop_tombstones,
)
from funnelhouse.sources.filesystem import (
    create_marker,
    exists,
    list_names,
    read_text,
    try_move,
)
from funnelhouse.sources.scratch import create_scratch_dir, scratch_scope

# A folder is compacted with the newer ones once they reach this fraction of its row count.
_REWRITE_RATIO = 0.25

CommitMetadata = Mapping[str, Any]


class ConflictingWriteError(RuntimeError):
    """Another job, or a stream with a different checkpoint, has written to the table."""


class MicroBatch(NamedTuple):
    """A micro-batch identifier. `stream` is the query ID, which changes with a new checkpoint."""

    stream: str
    number: int


class TableVersion(NamedTuple):
    """A table snapshot: its data `folders`, oldest first, and commit metadata (`notes`)."""

    number: int
    folders: Sequence[str]
    schema: Mapping[str, Any] | None
    notes: CommitMetadata


class _Table:
    """Base class that manages a table's data folders and commit log.

    Above `max_folders`, the newest folders are compacted, including older ones only if they are
    relatively small. Each row is rewritten just a few times, and small writes never trigger a
    large rewrite.
    """

    def __init__(self, spark: SparkSession, location: str, max_folders: int = 8):
        self.spark = spark
        self.location = location
        self.max_folders = max_folders
        self._version = TableVersion(0, [], None, {})

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 if there are no commits.

        Version numbers are contiguous, so an exponential search finds it in a few lookups.
        """
        number, step = self._version.number, 1
        while step:
            found = exists(self.spark, self._marker(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number != self._version.number:
            self._version = TableVersion(
                **json.loads(read_text(self.spark, self._marker(number)))
            )
        return self._version

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def has_batch(self, batch: MicroBatch | None) -> bool:
        """Return whether the batch is already committed and must be skipped on replay.

        Raises `ConflictingWriteError` if it is from another stream or precedes the last batch.
        """
        if (
            batch is None
            or (batch_metadata := self.version().notes.get("batch")) is None
        ):
            return False
        last = MicroBatch(*batch_metadata)
        if batch.stream != last.stream or batch.number < last.number:
            raise ConflictingWriteError(
                f"{self.location} is at {last}, so it cannot take {batch}"
            )
        return batch == last

    def rows_added_to(self, folders: Sequence[str]) -> DataFrame | None:
        """Return at least the rows written since the table consisted of `folders`.

        Returns None if that would be the entire table.
        """
        version = self._existing_version()
        if version.folders[0] not in folders:
            return None
        return self._read(
            version, [name for name in version.folders if name not in folders]
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and aborted writes, for a retention job to delete.

        Only call this while no load is running: an in-progress write looks like an aborted one.
        """
        names = set(list_names(self.spark, f"{self.location}/data")) - set(
            self.version().folders
        )
        return [self.path_of(name) for name in sorted(names)]

    def path_of(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.location}/data/{folder}"

    def _marker(self, number: int) -> str:
        return f"{self.location}/commits/{number:08d}.json"

    def _existing_version(self) -> TableVersion:
        if not (version := self.version()).number:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        return version

    def _read(
        self, version: TableVersion, folders: Sequence[str], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*StructType.fromJson(version.schema), *extra_fields])
        if not folders:
            return _create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.path_of, folders))

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = uuid.uuid4().hex
        rows.write.parquet(self.path_of(folder), partitionBy=partition_by)
        return folder

    def _merged(self, version: TableVersion, start: int) -> DataFrame:
        """Return the compacted rows of the version's folders from index `start` onward."""
        raise NotImplementedError

    def _with_room(self, version: TableVersion) -> Sequence[str]:
        """Return the version's folders, compacting them first if they exceed `max_folders`."""
        if len(version.folders) <= self.max_folders:
            return version.folders
        row_counts = [
            self._read(version, [folder]).count() for folder in version.folders
        ]
        start = len(row_counts) - 2
        while (
            start and sum(row_counts[start:]) >= _REWRITE_RATIO * row_counts[start - 1]
        ):
            start -= 1
        return [*version.folders[:start], self._write(self._merged(version, start))]

    def _publish(
        self,
        base: TableVersion,
        folders: list[str],
        schema: StructType,
        notes: CommitMetadata,
    ) -> None:
        version = TableVersion(base.number + 1, folders, schema.jsonValue(), notes)
        try:
            create_marker(
                self.spark, self._marker(version.number), json.dumps(version._asdict())
            )
        except FileExistsError as error:
            raise ConflictingWriteError(
                f"{self.location} was written by another job"
            ) from error


class AppendTable(_Table):
    """An append-only table. `compact_fn` can aggregate or sort rows during compaction."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(spark, location)
        self.tidy = compact_fn

    def append(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        overwrite: bool = False,
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Append the rows, idempotently per `batch`, and return them as stored.

        With `overwrite`, they replace all existing rows.
        """
        if not self.has_batch(batch):
            base = self.version()
            folders = [*([] if overwrite else self._with_room(base)), self._write(rows)]
            self._publish(
                base,
                folders,
                rows.schema,
                _build_commit_metadata(base, notes, batch, overwrite),
            )
        return self._read(self.version(), self.version().folders[-1:])

    def read(self, without_batch: MicroBatch | None = None) -> DataFrame:
        """Read all rows, excluding those of `without_batch` if it is the last committed batch."""
        version = self._existing_version()
        return self._read(
            version, version.folders[: -1 if self.has_batch(without_batch) else None]
        )

    def _merged(self, version: TableVersion, start: int) -> DataFrame:
        return self.tidy(self._read(version, version.folders[start:]))


class KeyedTable(_Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    A merge writes only the changed rows, so its cost scales with the size of the change rather
    than the table. Readers apply those change sets on top of the first folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        max_folders: int = 8,
    ):
        super().__init__(spark, location, max_folders)
        self.keys = list(keys)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot at the given or latest version. Later writes don't affect the result."""
        return self._merged(version or self._existing_version(), 0)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it doesn't exist yet."""
        return self.read() if self.exists() else _create_empty_df(self.spark, schema)

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        base: TableVersion | None = None,
    ) -> None:
        """Overwrite the table with `rows`, optionally partitioned by a column.

        If the rows were derived from a version of this table, pass that version as `base`.
        """
        notes, base = (base.notes, base) if base else ({}, self.version())
        self._publish(base, [self._write(rows, partition_by)], rows.schema, notes)

    def merge(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        check_keys: bool = True,
        overwrite: bool = False,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert `rows` by key, replacing every column of matched rows.

        The table is treated as empty if it doesn't exist or `overwrite` is set. Its schema evolves
        to match `rows`: new columns are null in unchanged rows and missing ones are dropped. A row
        whose optional `TOMBSTONE_COLUMN` is true deletes its key. Null-key rows are always inserted.

        Raises `DuplicateKeyError` on duplicate keys, before any file is added to the table.
        Callers can disable `check_keys` if the rows are already grouped by the key.
        """
        if self.has_batch(batch):
            return
        base = self.version()
        schema = rows.drop(TOMBSTONE_COLUMN).schema
        if overwrite := overwrite or not base.number:
            rows = drop_tombstones(rows)
        with scratch_scope():
            staging_path = f"{create_scratch_dir(self.spark)}/rows"
            rows.write.parquet(staging_path)
            rows = self.spark.read.schema(rows.schema).parquet(staging_path)
            if check_keys:
                require_unique(rows, self.keys)
            if overwrite:
                folders = [self._take_in(staging_path, rows)]
            elif (
                schema.simpleString() != StructType.fromJson(base.schema).simpleString()
            ):
                layers = [align_to_schema(self.read(base), schema), rows]
                folders = [
                    self._write(drop_tombstones(merge_layers_by_key(layers, self.keys)))
                ]
            elif not rows.isEmpty():
                folders = [*self._with_room(base), self._take_in(staging_path, rows)]
            elif _build_commit_metadata(base, notes) != base.notes:
                folders = list(base.folders)
            else:
                return
        self._publish(
            base, folders, schema, _build_commit_metadata(base, notes, batch, overwrite)
        )

    def compact(self) -> None:
        """Compact the table into one folder so that readers avoid joining the change sets."""
        if len((version := self.version()).folders) > 1:
            self.replace(self.read(version), base=version)

    def _take_in(self, staging_path: str, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        return (
            folder
            if try_move(self.spark, staging_path, self.path_of(folder))
            else self._write(rows)
        )

    def _merged(self, version: TableVersion, start: int) -> DataFrame:
        tombstone_fields = (
            [StructField(TOMBSTONE_COLUMN, BooleanType())]
            if len(version.folders) > 1
            else []
        )
        layers = [
            self._read(version, [folder], *tombstone_fields)
            for folder in version.folders[start:]
        ]
        merged = merge_layers_by_key(layers, self.keys)
        return merged if start else drop_tombstones(merged)


def _build_commit_metadata(
    base: TableVersion,
    notes: CommitMetadata | None,
    batch: MicroBatch | None = None,
    overwrite: bool = False,
) -> CommitMetadata:
    inherited_metadata = {} if overwrite else base.notes
    return {
        **inherited_metadata,
        **(notes or {}),
        **({"batch": batch} if batch else {}),
    }


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)
