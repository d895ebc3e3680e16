"""Batch, incremental and streaming readers for the raw sources."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    struct,
    sum_distinct,
    to_json,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from funnelhouse.functions.parsing import is_loaded_before
from funnelhouse.operators.merging import align_to_schema, union_all
from funnelhouse.sources.filesystem import exists, list_names
from funnelhouse.sources.schemas import ALL_SCHEMAS, EVENTS, FEED_SOURCES, MASTERS

# A directory of `<source>.parquet` files or directories, or a map of source name to catalog table.
Location = str | Mapping[str, str]

# A master table may store full snapshots as `delivery=<label>`. The label that sorts last is read.
DELIVERY_PREFIX = "delivery="

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class SourceIncrement(NamedTuple):
    """The sources filtered to new rows (`news`, None if unchanged) and the next manifest (`receipt`).

    If `is_whole` is set, a full refresh is required and `news` contains all rows.
    """

    news: "Sources | None"
    is_whole: bool
    receipt: Mapping[str, Any] | None


class Sources:
    """A per-run view of the raw sources. Files are listed once, so all models read the same data.

    Lifecycle events are stored in a single table or in one table per feed (see `FEED_SOURCES`).
    `overrides` maps source names to DataFrames to use instead of reading from `location`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._location = location
        self._overrides = dict(overrides or {})
        self._cutoffs: dict[str, datetime] = {}
        self._opened: dict[str, dict[str | None, DataFrame]] = {}

    def source(self, name: str) -> DataFrame:
        """Return a raw source with its declared schema."""
        return (
            self._overrides[name]
            if name in self._overrides
            else self._stored_rows(name)
        )

    def loaded_before(self, cutoff: datetime, names: Iterable[str] = (EVENTS,)) -> Self:
        """Return a copy with the named sources as of `cutoff`, excluding rows with no load time."""
        return self._changed(cutoffs=dict.fromkeys(names, cutoff), overrides={})

    def fingerprints(self, names: Sequence[str]) -> dict[str, str]:
        """Compute a content hash for each small source, ignoring row order and load timestamps."""
        row_hashes = [
            self.source(name)
            .drop("proctime")
            .select(
                lit(name).alias("name"), xxhash64(to_json(struct("*"))).alias("hash")
            )
            for name in names
        ]
        if not row_hashes:
            return {}
        checksum_agg = sum_distinct(col("hash").cast("decimal(38,0)")).cast("string")
        checksums = union_all(row_hashes).groupBy("name").agg(checksum_agg).collect()
        return dict.fromkeys(names, "") | dict(checksums)

    def arrivals(
        self, names: Sequence[str], previous_manifest: Mapping[str, Any] | None
    ) -> SourceIncrement:
        """Return the rows added to append-only sources since the call that produced `previous_manifest`.

        Only new files are read, unless a cutoff advanced. A few earlier rows may be repeated. If a
        listed file was modified or deleted, or a source is not file-based, all rows are returned.
        """
        files = self._files(names)
        cutoffs = {
            name: self._cutoffs.get(name, datetime.max).isoformat() for name in names
        }
        manifest = None if files is None else {"files": files, "cutoffs": cutoffs}
        if not (
            manifest
            and previous_manifest
            and _extends_receipt(manifest, previous_manifest)
        ):
            return SourceIncrement(self, True, manifest)
        if manifest == previous_manifest:
            return SourceIncrement(None, False, manifest)

        new_files = {
            path: size
            for path, (size, _) in files.items()
            if path not in previous_manifest["files"]
        }
        is_new_name = col("_metadata.file_name").isin(
            [path.rpartition("/")[2] for path in new_files]
        )
        in_new_file = is_new_name & col("_metadata.file_size").isin(
            list(new_files.values())
        )

        def read_new_rows(name: str) -> DataFrame:
            if (previous_cutoff := previous_manifest["cutoffs"][name]) == cutoffs[name]:
                return self._stored_rows(name, in_new_file)
            already_loaded = is_loaded_before(
                "proctime", datetime.fromisoformat(previous_cutoff)
            )
            return self._stored_rows(
                name, in_new_file | isnull("proctime") | ~already_loaded
            )

        incremental_sources = self._changed(
            cutoffs={}, overrides={name: read_new_rows(name) for name in names}
        )
        return SourceIncrement(incremental_sources, False, manifest)

    def _changed(
        self, cutoffs: Mapping[str, datetime], overrides: Mapping[str, DataFrame]
    ) -> Self:
        clone = type(self)(self.spark, self._location, {**self._overrides, **overrides})
        clone._cutoffs, clone._opened = {**self._cutoffs, **cutoffs}, self._opened
        return clone

    def _stored_rows(self, name: str, predicate: Column | None = None) -> DataFrame:
        dfs = []
        for feed, df in self._tables(name).items():
            df = df if predicate is None else df.filter(predicate)
            dfs.append(df.withColumn("feed", lit(feed)) if feed else df)
        df = union_all(dfs)
        if not isinstance(self._location, str):
            df = align_to_schema(df, StructType.fromDDL(ALL_SCHEMAS[name]))
        if name in self._cutoffs:
            df = df.filter(is_loaded_before("proctime", self._cutoffs[name]))
        return df

    def _tables(self, name: str) -> dict[str | None, DataFrame]:
        """Return a source's underlying tables, keyed by feed, or by None if not split by feed."""
        if name not in self._opened:
            is_split_by_feed = name == EVENTS and self._has(FEED_SOURCES["created"])
            table_names = FEED_SOURCES if is_split_by_feed else {None: name}
            tables = {
                feed: self._open(table_name, name)
                for feed, table_name in table_names.items()
            }
            self._opened.setdefault(name, tables)
        return self._opened[name]

    def _has(self, name: str) -> bool:
        if isinstance(self._location, str):
            return exists(self.spark, source_path(self._location, name))
        return name in self._location

    def _open(self, name: str, schema_key: str) -> DataFrame:
        if not isinstance(self._location, str):
            self.spark.catalog.refreshTable(self._location[name])
            return self.spark.table(self._location[name])
        path = source_path(self._location, name)
        entries = list_names(self.spark, path) if name in MASTERS else []
        if deliveries := [
            entry for entry in entries if entry.startswith(DELIVERY_PREFIX)
        ]:
            path = f"{path}/{deliveries[-1]}"
        return self.spark.read.schema(ALL_SCHEMAS[schema_key]).parquet(path)

    def _files(self, names: Sequence[str]) -> dict[str, list[int]] | None:
        """Return each input file's size and mtime, or None if any source is not file-based."""
        if self._overrides.keys() & set(names):
            return None
        tables = [df for name in names for df in self._tables(name).values()]
        try:
            paths = [
                p
                for df in tables
                for p in df.select("_metadata.file_size").inputFiles()
            ]
        except AnalysisException:
            return None
        if not paths:
            return {}
        listing = self.spark.read.format("binaryFile").load(list(map(unquote, paths)))
        files = listing.select(
            "_metadata.file_path", "length", unix_millis("modificationTime")
        )
        return {path: [size, mtime] for path, size, mtime in files.collect()}


def _extends_receipt(current: Mapping[str, Any], previous: Mapping[str, Any]) -> bool:
    files_unchanged = all(
        current["files"].get(path) == stats for path, stats in previous["files"].items()
    )
    return files_unchanged and all(
        current["cutoffs"][name] >= cutoff
        for name, cutoff in previous["cutoffs"].items()
    )


def read_source(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read one source with its declared schema."""
    return Sources(spark, location).source(name)


def read_next_deliveries(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the next snapshot of each named master table from `masters_next`, by `master_name`."""
    next_deliveries = spark.read.parquet(source_path(source_dir, "masters_next"))
    return {
        name: align_to_schema(
            next_deliveries.filter(col("master_name") == name),
            StructType.fromDDL(ALL_SCHEMAS[name]),
        )
        for name in names
    }


def stream_source(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read the files that arrive anywhere under `<landing_dir>/<name>.parquet` as a stream."""
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    return reader.parquet(source_path(landing_dir, name), recursiveFileLookup=True)


def stream_new_paths(
    spark: SparkSession, landing_dir: str, names: Iterable[str]
) -> DataFrame:
    """Stream the `path` of each new source file without reading its contents."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    path_glob = source_path(landing_dir, "{" + ",".join(names) + "}")
    return reader.load(path_glob, recursiveFileLookup=True).select("path")


def source_path(source_dir: str, name: str) -> str:
    """Return the path of a source under `source_dir`."""
    return f"{source_dir}/{name}.parquet"
