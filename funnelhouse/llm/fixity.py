"""Audit the integrity of WARC file replicas with Merkle trees.

A leaf is the SHA-256 of a record's stored bytes. Each level 1 node hashes, in order, the leaves
that start in one byte range. Higher levels cover wider ranges, and the root covers the whole file.
Each replica is read once to build its trees. An audit compares the roots and descends only where
they differ, so a healthy file needs only one comparison.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from funnelhouse.functions.columns import record
from funnelhouse.llm.corpus import materialize_and_free_shuffles
from funnelhouse.llm.files import open_file
from funnelhouse.llm.warc import read_extents, read_range
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.operators.merging import union_all

# Records are level 0. Every tree has the same height, so levels align for replicas of any length.
ROOT_LEVEL, _FAN_OUT = 4, 16

_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "position": pa.int64(),
        "parent": pa.int64(),
        "digest": pa.binary(),
        "is_sound": pa.bool_(),
        "length": pa.int64(),
        "is_record": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "replica": pa.string(),
        "file": pa.string(),
    }
)


class _MerkleNode(NamedTuple):
    level: int
    position: int
    parent: int
    digest: bytes
    is_sound: bool
    length: int
    is_record: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def build_merkle_trees(
    archives: DataFrame, location: str, range_bytes: int = 1 << 18
) -> DataFrame:
    """Build the archives' trees, write them to `location` partitioned by level, and return them.

    Each row of `archives` gives the `path` of a `file` in a `replica`. Files named `*.gz` are read
    as compressed. A leaf's `position` is its byte offset; level 1 has one node per `range_bytes`.

    Rows with a null in any of the three columns are ignored, as are other columns. If a file has
    several paths in one replica, the lexicographically smallest is used. A nonexistent path
    produces no tree, and an empty file produces only a root.
    """
    spark = archives.sparkSession
    paths = archives.select(
        *(col(name).cast("string") for name in ("replica", "file", "path"))
    )
    replica_files = (
        paths.dropna().groupBy("replica", "file").agg(F.min("path").alias("path"))
    )
    # Set the partition count explicitly: a path's size does not reflect the cost of hashing its file.
    repartitioned = replica_files.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    nodes = repartitioned.mapInArrow(
        partial(_build_tree_batches, range_bytes=range_bytes),
        from_arrow_schema(_NODE_SCHEMA),
    )
    nodes.write.parquet(location, partitionBy="level")
    return spark.read.schema(nodes.schema).parquet(location)


def audit_merkle_trees(trees: DataFrame) -> DataFrame:
    """Find every difference between replicas, and any corruption common to all of them.

    Returns one row per `file`, `replica` and `finding`, with the `offset`, `length`, `record_id`
    and `target_uri` where known, and the `good_replica` and `good_offset` to restore from. Healthy
    trees or empty input produce no rows. The findings are:

    - 'missing_file': the file exists only in other replicas;
    - 'unreadable': the bytes cannot be parsed as a record;
    - 'missing': the record exists in other replicas but is absent or unreadable in this one;
    - 'corrupt': the record does not match its own block digest;
    - 'altered': more replicas agree on a different valid version of the record;
    - 'disputed': valid versions tie for the most replicas, so no `good_replica` is reported;
    - 'moved': the record is intact, but not at the most common offset (the largest, if tied).
    """
    roots = trees.where(col("level") == ROOT_LEVEL)
    replicas = [row.replica for row in roots.select("replica").distinct().collect()]
    present_replicas = collect_set("replica").alias("holders")
    files = materialize_and_free_shuffles(
        roots.groupBy("file").agg(
            present_replicas, _replicas_match_and_valid().alias("agree")
        )
    )
    missing_replicas = array_except(lit(replicas).cast("array<string>"), "holders")
    missing_files = files.select("file", explode(missing_replicas).alias("replica"))

    mismatches = files.where("NOT agree").selectExpr(
        "file", "holders", "0L AS position"
    )
    for level in reversed(range(ROOT_LEVEL)):
        parents = mismatches.selectExpr("file", "holders", "position AS parent")
        mismatches = materialize_and_free_shuffles(
            trees.where(col("level") == level)
            .join(broadcast_if_small(parents), ["file", "parent"])
            .groupBy("file", "holders", "position")
            .agg(
                _replicas_match_and_valid().alias("agree"),
                collect_list(struct(*trees.columns)).alias("nodes"),
            )
            .where("NOT agree OR size(nodes) < size(holders)")
        )

    leaves = mismatches.select("holders", inline("nodes")).withColumnRenamed(
        "position", "offset"
    )
    unreadable = leaves.where("NOT is_record").select(
        "file", "replica", "offset", "length"
    )
    return union_all(
        [
            _audit_records(leaves.where("is_record")),
            unreadable.withColumn("finding", lit("unreadable")),
            missing_files.withColumn("finding", lit("missing_file")),
        ]
    )


def _replicas_match_and_valid() -> Column:
    return (F.min("digest") == F.max("digest")) & bool_and("is_sound")


def _audit_records(records: DataFrame) -> DataFrame:
    """Compare each replica's version of a record against the most common valid version."""
    record_key = coalesce("record_id", F.hex("digest"))
    occurrence = expr(
        "row_number() OVER (PARTITION BY file, identity, replica ORDER BY offset)"
    )
    metadata_columns = ("length", "record_id", "target_uri")
    version_struct = struct(
        "is_sound", "digest", "offset", "replica", *metadata_columns
    )

    def count_votes(version: Column, *fields: str) -> Column:
        def fields_match(other: Column) -> Column:
            return record(**{f: other[f] for f in fields}) == record(
                **{f: version[f] for f in fields}
            )

        return size(F.filter("versions", fields_match))

    def build_sort_key(version: Column) -> Column:
        counts = {
            "votes": count_votes(version, "digest"),
            "in_place": count_votes(version, "digest", "offset"),
        }
        return record(is_sound=version["is_sound"], **counts, version=version)

    replica_version = col("own")
    best_version = col("best")
    is_tied = exists(
        "versions",
        lambda other: other["is_sound"]
        & (other["digest"] != best_version["digest"])
        & (count_votes(other, "digest") == count_votes(best_version, "digest")),
    )
    finding = (
        when(replica_version.isNull(), "missing")
        .when(~replica_version["is_sound"], "corrupt")
        .when(is_tied, "disputed")
        .when(replica_version["digest"] != best_version["digest"], "altered")
        .when(replica_version["offset"] != best_version["offset"], "moved")
    )
    versions_in_replica = F.filter(
        "versions", lambda version: version["replica"] == col("replica")
    )
    restore_source = when(best_version["is_sound"] & ~is_tied, best_version)
    return (
        records.withColumn("identity", record_key)
        .withColumn("repeat", occurrence)
        .groupBy("file", "holders", "identity", "repeat")
        .agg(collect_list(version_struct).alias("versions"))
        .withColumn("best", array_max(transform("versions", build_sort_key))["version"])
        .withColumn("replica", explode("holders"))
        .withColumn("own", get(versions_in_replica, 0))
        .select(
            "file",
            "replica",
            finding.alias("finding"),
            "own.offset",
            "own.length",
            "best.record_id",
            "best.target_uri",
            restore_source["replica"].alias("good_replica"),
            restore_source["offset"].alias("good_offset"),
        )
        .dropna(subset="finding")
    )


def _build_tree_batches(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
        try:
            file = io.BufferedReader(open_file(archive["path"]), 1 << 20)
        except FileNotFoundError:
            continue
        with file:
            nodes = _build_tree(
                list(
                    _iter_leaf_nodes(file, archive["file"].endswith(".gz"), range_bytes)
                )
            )
        columns = [
            *zip(*nodes),
            *([archive[name]] * len(nodes) for name in ("replica", "file")),
        ]
        yield pa.record_batch(columns, schema=_NODE_SCHEMA)


def _iter_leaf_nodes(
    file: io.BufferedReader, is_compressed: bool, range_bytes: int
) -> Iterator[_MerkleNode]:
    for offset, length, headers, is_valid in read_extents(file, is_compressed):
        digest = _compute_digest(b"\x00", read_range(file, offset, length))
        identifiers = map((headers or {}).get, ("warc-record-id", "warc-target-uri"))
        parent = offset // range_bytes
        yield _MerkleNode(
            0, offset, parent, digest, is_valid, length, bool(headers), *identifiers
        )


def _build_tree(leaves: list[_MerkleNode]) -> list[_MerkleNode]:
    levels = [leaves]
    for level in range(1, ROOT_LEVEL):
        by_parent = groupby(levels[-1], lambda child: child.parent)
        levels.append(
            [
                _build_branch_node(level, position, list(children))
                for position, children in by_parent
            ]
        )
    return [*chain.from_iterable(levels), _build_branch_node(ROOT_LEVEL, 0, levels[-1])]


def _build_branch_node(
    level: int, position: int, children: list[_MerkleNode]
) -> _MerkleNode:
    return _MerkleNode(
        level,
        position,
        parent=position // _FAN_OUT if level + 1 < ROOT_LEVEL else 0,
        digest=_compute_digest(
            b"\x01", (child.position.to_bytes(8) + child.digest for child in children)
        ),
        is_sound=all(child.is_sound for child in children),
        length=sum(child.length for child in children),
    )


def _compute_digest(prefix: bytes, chunks: Iterable[bytes]) -> bytes:
    """Compute SHA-256 with a domain separation prefix so a leaf cannot be mistaken for a branch."""
    digest = hashlib.sha256(prefix)
    for chunk in chunks:
        digest.update(chunk)
    return digest.digest()
