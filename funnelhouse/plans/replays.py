"""Replays of past loads and failure recovery simulations, run against a scratch warehouse.

Events have a load timestamp, so any past run can be replayed on exactly the events available at
the time. This shows what a load strategy would have written before it is used in production.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.staging import Staging
from funnelhouse.models.state import COST_CENTER_COLUMNS, LIFECYCLE_COLUMNS
from funnelhouse.operators.merging import DuplicateKeyError, union_all
from funnelhouse.plans.facts import STATE_FACT, VISIT_CRITERIA_FACT, VISIT_FACT, Fact
from funnelhouse.plans.repair import repair_facts
from funnelhouse.plans.versions import record_versions, get_versions_table
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.sources.readers import read_next_deliveries
from funnelhouse.sources.schemas import CAMPAIGN_SOURCES, LEAD_SOURCES, MASTERS
from funnelhouse.sources.scratch import create_scratch_dir, scratch_scope

# Default cutoffs for the replayed runs.
JULY_RUN = datetime(2024, 7, 1)
OCTOBER_RUN = datetime(2024, 10, 1)
NOVEMBER_RUN = datetime(2024, 11, 1)
DECEMBER_RUN = datetime(2024, 12, 1)

LOAD_RUN_COLUMN = "load_run"


def _build_staging_runs(
    spark: SparkSession, source_dir: str, cutoffs: Iterable[datetime]
) -> list[Staging]:
    """Return the staging input as of each cutoff, followed by a final one with all events."""
    staging = Staging.over(spark, source_dir)
    return [*map(staging.as_loaded_before, cutoffs), staging]


def _replay(runs: Sequence[Staging], *fact_versions: Fact) -> DataFrame:
    """Load a fact once per run and return it, with `load_run` as the run that last wrote a row.

    Each run uses the next version of the fact's definition; any remaining runs reuse the last one.
    """
    spark = runs[0].spark
    warehouse_dir = create_scratch_dir(spark)
    with scratch_scope():
        for run_number, staging in enumerate(runs, start=1):
            fact = fact_versions[min(run_number, len(fact_versions)) - 1]
            warehouse = Warehouse(spark, warehouse_dir)
            warehouse.load_facts(staging, [fact], {LOAD_RUN_COLUMN: lit(run_number)})
    return warehouse.table(fact.name).read().selectExpr(*fact.columns, LOAD_RUN_COLUMN)


def _replay_repairs(runs: Sequence[Staging], *facts: Fact) -> DataFrame:
    """Repair the facts once per run, and return the first with the `load_run` of each row."""
    spark = runs[0].spark
    warehouse_dir = create_scratch_dir(spark)
    for run_number, staging in enumerate(runs, start=1):
        warehouse = Warehouse(spark, warehouse_dir)
        with scratch_scope():
            repair_facts(warehouse, staging, facts, {LOAD_RUN_COLUMN: lit(run_number)})
    return (
        warehouse.table(facts[0].name)
        .read()
        .selectExpr(*facts[0].columns, LOAD_RUN_COLUMN)
    )


def visit_fact_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the wide visit fact after a full load, including prospects with no change time."""
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    with scratch_scope():
        warehouse.load_facts(Staging.over(spark, source_dir), [VISIT_FACT])
    return warehouse.table(VISIT_FACT.name).read().selectExpr(*VISIT_FACT.columns)


def visit_fact_incremental_load(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = (OCTOBER_RUN,)
) -> DataFrame:
    """Return the wide visit fact after an initial load and watermark-based upserts."""
    return _replay(_build_staging_runs(spark, source_dir, cutoffs), VISIT_FACT)


def visit_criteria_fact_load(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = (JULY_RUN, OCTOBER_RUN),
) -> DataFrame:
    """Return the narrow visit-criteria fact after an initial load and watermark-based upserts."""
    return _replay(_build_staging_runs(spark, source_dir, cutoffs), VISIT_CRITERIA_FACT)


def fact_lookback_load(
    spark: SparkSession,
    source_dir: str,
    lookback: timedelta = timedelta(days=30),
    cutoffs: Sequence[datetime] = (OCTOBER_RUN,),
) -> DataFrame:
    """Return the lifecycle fact after loads that use a lookback window to capture late events."""
    fact = Fact("lifecycle_fact", tuple(LIFECYCLE_COLUMNS), lookback)
    return _replay(_build_staging_runs(spark, source_dir, cutoffs), fact)


def fact_schema_sync(
    spark: SparkSession, source_dir: str, cutoff: datetime = OCTOBER_RUN
) -> DataFrame:
    """Replay schema evolution: a status fact's second load drops `zip_code` and adds two columns."""
    common_columns = (
        "id_prospect",
        "prospect_status",
        "dh_last_modification",
        "cost_center",
    )
    return _replay(
        _build_staging_runs(spark, source_dir, [cutoff]),
        Fact("status_fact", (*common_columns, "zip_code")),
        Fact("status_fact", (*common_columns, "segment", "dh_closing")),
    )


def fact_late_arrival_repair(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = (DECEMBER_RUN,)
) -> DataFrame:
    """Return the prospect state after repairs for newly arrived events; matches a full rebuild."""
    return _replay_repairs(_build_staging_runs(spark, source_dir, cutoffs), STATE_FACT)


def fact_master_change_repair(
    spark: SparkSession, source_dir: str, cutoff: datetime = OCTOBER_RUN
) -> DataFrame:
    """Return the visit fact repaired for late leads and profiles and the next master data delivery.

    The first run has all events, but only the leads and profiles loaded before `cutoff`. The second
    has no new events, so a watermark-based load would change nothing. Both facts are repaired.
    """
    initial_sources = CallCenter(spark, source_dir).loaded_before(
        cutoff, LEAD_SOURCES + CAMPAIGN_SOURCES
    )
    updated_sources = CallCenter(
        spark, source_dir, read_next_deliveries(spark, source_dir, MASTERS)
    )
    return _replay_repairs(
        [Staging(initial_sources), Staging(updated_sources)],
        VISIT_FACT,
        VISIT_CRITERIA_FACT,
    )


def snapshot_version_history(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = (OCTOBER_RUN, NOVEMBER_RUN, DECEMBER_RUN),
) -> DataFrame:
    """Return the SCD Type 2 history of reportable visits, with each version's valid run range."""
    warehouse_dir = create_scratch_dir(spark)
    for run_number, staging in enumerate(
        _build_staging_runs(spark, source_dir, cutoffs), start=1
    ):
        warehouse = Warehouse(spark, warehouse_dir)
        with scratch_scope():
            record_versions(warehouse, staging, run_number)
    return get_versions_table(warehouse).read()


def warehouse_run_restart(
    spark: SparkSession, source_dir: str, cutoff: datetime = OCTOBER_RUN
) -> DataFrame:
    """Simulate recovery from an interrupted run, reporting fact and control table state per phase.

    After a complete `first` run, the next one is `stopped` once it has started the second fact.
    Its pending control row is `cleaned`, and a `restarted` run completes from stored state alone.
    """
    warehouse_dir = create_scratch_dir(spark)
    initial_staging, full_staging = _build_staging_runs(spark, source_dir, [cutoff])

    def simulate_interrupted_run(warehouse: Warehouse) -> None:
        warehouse.load_facts(full_staging, [VISIT_FACT])
        warehouse.control.start(VISIT_CRITERIA_FACT.name)

    phases = {
        "first": lambda warehouse: warehouse.load_facts(initial_staging),
        "stopped": simulate_interrupted_run,
        "cleaned": lambda warehouse: warehouse.control.close_pending(),
        "restarted": lambda warehouse: warehouse.load_facts(full_staging),
    }
    reports = []
    with scratch_scope():
        for phase, run_phase in phases.items():
            warehouse = Warehouse(spark, warehouse_dir)
            run_phase(warehouse)
            reports.append(warehouse.fact_report().withColumn("phase", lit(phase)))
    return union_all(reports).select(
        "phase",
        "table_name",
        "status",
        "total_rows",
        "error_message",
        "stored_rows",
        "watermark",
    )


def load_failure_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge three sources into keyed tables, and report which merges failed on duplicate keys."""
    staging = Staging.over(spark, source_dir)
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    loads = {
        "cost_centers": (staging.state(*COST_CENTER_COLUMNS), "id_prospect"),
        "opportunities": (staging.state(*LIFECYCLE_COLUMNS), "opportunity_number"),
        "listed_campaigns": (
            staging.call_center.source("prospect_campaigns"),
            "id_prospecto",
        ),
    }
    merge_results = [
        _try_merge(warehouse, name, rows, key) for name, (rows, key) in loads.items()
    ]
    return (
        warehouse.control.read()
        .join(union_all(merge_results), "table_name")
        .select(
            "table_name",
            "status",
            "total_rows",
            "duplicate_keys",
            "stored_rows",
            "error_message",
        )
    )


def _try_merge(warehouse: Warehouse, name: str, rows: DataFrame, key: str) -> DataFrame:
    table = warehouse.table(name, [key])
    duplicate_count = 0
    try:
        with warehouse.control.audited(name, table):
            table.merge(rows)
    except DuplicateKeyError as error:
        duplicate_count = error.duplicates
    return table.read_or_empty(rows.schema).agg(
        lit(name).alias("table_name"),
        lit(duplicate_count).cast("bigint").alias("duplicate_keys"),
        count("*").alias("stored_rows"),
    )
