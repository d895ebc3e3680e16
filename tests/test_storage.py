"""Tests for atomic table writes and scratch directories on shared storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from funnelhouse.operators.merging import DuplicateKeyError
from funnelhouse.session import run_concurrently
from funnelhouse.sources.scratch import (
    get_checkpoint_root,
    create_scratch_dir,
    scratch_scope,
)
from funnelhouse.sources.tables import (
    AppendTable,
    MicroBatch,
    ConflictingWriteError,
    KeyedTable,
)
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_tuples

DDL = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_folders=2)
    table.merge(make_dataframe(spark, DDL, [(1, "a"), (2, "b"), (None, "c")]))
    return table


def read_stored_rows(table):
    return collect_tuples(KeyedTable(table.spark, table.location, table.keys).read())


def test_merge_applies_upserts_and_deletes_across_compaction(spark, table):
    snapshot_df = table.read()
    table.merge(make_dataframe(spark, DDL, [(1, None), (3, "d"), (None, "e")]))
    table.merge(
        make_dataframe(
            spark, f"{DDL}, _removed boolean", [(2, None, True), (3, "f", False)]
        )
    )
    expected = [(1, None), (3, "f"), (None, "c"), (None, "e")]
    assert_same_rows(read_stored_rows(table), expected)
    assert table.unused_folders() == []

    table.merge(make_dataframe(spark, DDL, [(2, "g")]))
    assert_same_rows(read_stored_rows(table), [*expected, (2, "g")])
    assert (table.version().number, len(table.version().folders)) == (4, 2)
    assert len(table.unused_folders()) == 3
    assert_same_rows(collect_tuples(snapshot_df), [(1, "a"), (2, "b"), (None, "c")])

    table.merge(make_dataframe(spark, DDL, [(2, "h")]))
    table.compact()
    assert_same_rows(read_stored_rows(table), [*expected, (2, "h")])
    assert len(table.unused_folders()) == 6


def test_merge_evolves_schema_for_added_and_dropped_columns(spark, table):
    table.merge(make_dataframe(spark, "key int, amount bigint", [(2, 5)]))
    assert table.read().columns == ["key", "amount"]
    assert_same_rows(read_stored_rows(table), [(1, None), (2, 5), (None, None)])


def test_rejected_failed_or_empty_merge_leaves_files_unchanged(spark, table):
    rows_before = read_stored_rows(table)
    files_before = set(Path(table.location).rglob("*"))
    with pytest.raises(DuplicateKeyError) as exc_info:
        table.merge(
            make_dataframe(
                spark, DDL, [(1, "x"), (1, "x"), (4, "y"), (None, "z"), (None, "z")]
            )
        )
    assert exc_info.value.duplicates == 1
    failing_column = when(col("id") == 7, raise_error("broken task")).otherwise("x")
    with pytest.raises(Exception, match="broken task"):
        table.merge(
            spark.range(8).select(expr("int(id) AS key"), failing_column.alias("value"))
        )
    table.merge(make_dataframe(spark, DDL, []))
    assert_same_rows(read_stored_rows(table), rows_before)
    assert set(Path(table.location).rglob("*")) == files_before


def test_micro_batch_writes_are_idempotent(spark, table, tmp_path):
    log_table = AppendTable(spark, f"{tmp_path}/log")
    for value in ("first attempt", "second attempt"):
        table.merge(make_dataframe(spark, DDL, [(1, value)]), MicroBatch("query", 0))
        appended_df = log_table.append(
            make_dataframe(spark, DDL, [(1, value)]), MicroBatch("query", 0)
        )
        assert collect_tuples(appended_df) == [(1, "first attempt")]
    assert (1, "first attempt") in read_stored_rows(table)
    assert (
        log_table.read().count(),
        log_table.read(without_batch=MicroBatch("query", 0)).count(),
    ) == (1, 0)


def test_merge_rejects_batches_after_checkpoint_reset(spark, table):
    table.merge(make_dataframe(spark, DDL, [(1, "x")]), MicroBatch("query", 3))
    for batch in (
        MicroBatch("new query", 0),
        MicroBatch("new query", 4),
        MicroBatch("query", 2),
    ):
        with pytest.raises(ConflictingWriteError):
            table.merge(make_dataframe(spark, DDL, [(1, "y")]), batch)


def test_merge_raises_conflict_when_concurrent_writer_commits_first(
    spark, table, monkeypatch
):
    def simulate_concurrent_write(*_):
        concurrent_writer = KeyedTable(spark, table.location, table.keys)
        concurrent_writer.merge(
            make_dataframe(spark, DDL, [(1, "rival")]), check_keys=False
        )

    monkeypatch.setattr(
        "funnelhouse.sources.tables.require_unique", simulate_concurrent_write
    )
    with pytest.raises(ConflictingWriteError):
        table.merge(make_dataframe(spark, DDL, [(2, "too late")]))
    assert_same_rows(read_stored_rows(table), [(1, "rival"), (2, "b"), (None, "c")])


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(spark.range(1_000).selectExpr("int(id) AS key", "'old' AS value"))
    [base_dir] = table.version().folders
    for key in range(12):
        table.merge(
            make_dataframe(spark, f"{DDL}, _removed boolean", [(key, "new", key == 0)])
        )
    assert table.version().folders[0] == base_dir and len(table.version().folders) < 9
    assert sorted(read_stored_rows(table)) == [
        (key, "new" if key < 12 else "old") for key in range(1, 1_000)
    ]


def test_scratch_scope_deletes_only_its_own_directories(spark):
    unscoped_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dirs = [
            create_scratch_dir(spark),
            *run_concurrently(spark, lambda: create_scratch_dir(spark)),
        ]
    assert unscoped_dir.startswith(get_checkpoint_root(spark))
    assert [
        Path(urlparse(uri).path).exists() for uri in [unscoped_dir, *scoped_dirs]
    ] == [True, False, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_root(configured_session) == "hdfs:///shared"


def test_local_session_falls_back_to_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_root(session)
        == get_checkpoint_root(session)
        == checkpoint_dirs[1]
    )
