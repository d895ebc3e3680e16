"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from funnelhouse.models import queries
from funnelhouse.models.staging import Staging
from funnelhouse.operators import sequences
from funnelhouse.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    join_many_to_many,
    join_skewed,
    prefilter_by_keys,
)
from funnelhouse.operators.sequences import (
    join_asof_forward,
    previous_value,
    with_running_aggregates,
)
from funnelhouse.session import session_settings
from funnelhouse.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_tuples

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_distribute_same_key_and_time_across_partitions(
    spark, tiny_slices
):
    df = spark.range(20_000).selectExpr("1 AS key", "0 AS time", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_running_aggregates(
            df, ["key"], ["time", "id"], before=previous_value("id")
        )
        partition_stats_df = result.groupBy(spark_partition_id()).agg(
            expr("count_if(before = id - 1)")
        )
        rows_per_partition = [
            correct_count for _, correct_count in partition_stats_df.collect()
        ]
    assert sum(rows_per_partition) == 19_999
    assert max(rows_per_partition) < 20_000 / 4


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    df = spark.range(200_000).selectExpr("if(id % 3 = 0, 0, id % 5000) AS key", "id")
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
    settings = {
        **NO_AUTOMATIC_BROADCAST,
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, settings):
        result = (
            join_skewed(df, min_ids_df, ["key"])
            .groupBy("key")
            .agg(expr("max(id - first)"))
        )
        assert len(result.collect()) == 5000
    assert "skew=true" in get_executed_plan(result)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_many_to_many_join_distributes_hot_key_across_partitions(spark, threshold):
    left_df, right_df = (
        spark.range(3_100).selectExpr(
            "if(id < 3000, 0, nullif(id, 3000)) AS key", f"id AS {side}"
        )
        for side in ("a", "b")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_many_to_many(left_df, right_df, ["key"])
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), expr("sum(a * b)")
        )
        _, counts, sums = zip(*partition_stats_df.collect())
    assert sum(counts) == 9_000_099 and max(counts) < sum(counts) / 4
    assert sum(sums) == sum(range(3_000)) ** 2 + sum(n * n for n in range(3_001, 3_100))


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(spark):
    keys_df = spark.range(-500, 100_000, 100).selectExpr("int(id) AS id")
    with session_settings(
        spark, {**NO_AUTOMATIC_BROADCAST, MAX_BROADCAST_BYTES_SETTING: "-1"}
    ):
        filtered_df = prefilter_by_keys(spark.range(-500, 100_000), keys_df)
        retained_keys = {key for (key,) in collect_tuples(filtered_df)}
    assert (
        retained_keys >= set(range(-500, 100_000, 100)) and len(retained_keys) < 1_050
    )
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)


def test_only_small_dataframes_are_broadcast(spark):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        for row_count, expected in ((1_000, True), (100_000_000, False)):
            joined_df = spark.range(10).join(
                broadcast_if_small(spark.range(row_count)), "id"
            )
            assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == expected


def test_wide_state_rows_are_shuffled_once(spark, small_dir):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_executed_plan(queries.prospect_current_state(spark, small_dir))
    plan_above_first_scan = plan[: plan.index("FileScan")]
    assert plan_above_first_scan.count("Exchange") == 1
    assert "partial_max(created" in plan_above_first_scan
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)


def test_state_projection_prunes_unused_columns_and_joins(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            Staging.over(spark, small_dir).state("id_prospect", "ds_acd")
        )
    assert plan.count("FileScan") == 1
    assert not re.search("Join|ownership|property_data", plan)
    assert re.search(r"PushedFilters: \[.*feed", plan)


def test_leads_are_enriched_without_shuffle(spark, small_dir):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_executed_plan(queries.dialer_leads(spark, small_dir))
    assert "Exchange" not in plan[: plan.index("FileScan")]
    assert plan.count("BroadcastHashJoin") == 4


def test_single_column_projections_match_full_state(spark, tangled_dir):
    staging = Staging.over(spark, tangled_dir)
    full_state_df = materialize(staging.state())
    full_state_df = full_state_df.withColumn(
        "is_installed", col("prospect_status") == "INSTALLED"
    )

    def assert_column_matches(column):
        projected_df = staging.state("id_prospect", column)
        assert_same_rows(
            collect_tuples(projected_df),
            collect_tuples(full_state_df.select(*projected_df.columns)),
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_column_matches, full_state_df.columns))


def test_asof_join_distributes_same_key_and_time_across_partitions(spark, tiny_slices):
    left_df = spark.range(20_000).selectExpr("1 AS key", "5 AS time", "id")
    right_df = spark.range(3).selectExpr(
        "1 AS key", "int(id * 4) AS time", "id AS found"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_asof_forward(left_df, right_df, "key", "time", "found").filter(
            "found = 2"
        )
        rows_per_partition = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_partition) == 20_000
    assert max(rows_per_partition) < 20_000 / 4


def test_running_aggregates_scale_to_large_slice_counts(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(sequences, "_SLICES_PER_PARTITION", 5_000)
    df = spark.range(160_000).selectExpr("1 AS key", "id")
    result = with_running_aggregates(
        df, ["key"], ["id"], earlier=sequences.sum_before(lit(1))
    )
    assert result.filter("earlier = id").count() == 160_000


def test_candidate_leads_are_selected_without_shuffle(spark, tangled_dir):
    call_center = Staging.over(spark, tangled_dir).call_center
    plan = get_executed_plan(call_center.contenders_among(call_center.contacts()))
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_asof_join_breaks_ties_by_smallest_value(spark, tiny_slices):
    left_df = spark.range(3).selectExpr("1 AS key", "id AS time")
    right_df = spark.range(300).selectExpr("1 AS key", "id % 3 AS time", "id AS found")
    joined_df = join_asof_forward(left_df, right_df, "key", "time", "found")
    assert sorted(collect_tuples(joined_df)) == [(1, 0, 0), (1, 1, 1), (1, 2, 2)]
