"""The end-to-end pipeline: validate the sources, load both facts and test the result."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.models.staging import Staging
from funnelhouse.operators.merging import DuplicateKeyError
from funnelhouse.plans.facts import FACTS
from funnelhouse.plans.warehouse import DEFAULT_TARGET, Warehouse
from funnelhouse.quality.freshness import DEFAULT_CHECK_TIME, source_freshness
from funnelhouse.quality.key_checks import check_models, source_tests
from funnelhouse.session import run_concurrently
from funnelhouse.sources.scratch import create_scratch_dir, scratch_scope

# Result tables for the latest run's data quality checks, mapped to their key columns.
CHECK_TABLES = {
    "source_tests": ("source", "column_name", "test"),
    "source_freshness": ("source",),
    "model_tests": ("model", "column_name", "test"),
}


def warehouse_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target_name: str = DEFAULT_TARGET,
    as_of: datetime = DEFAULT_CHECK_TIME,
    full_refresh: bool = False,
) -> DataFrame:
    """Update the warehouse in `output_dir` and return one summary row per fact.

    Failed tests and sources that are stale at `as_of` are recorded but don't fail the load.
    A `full_refresh` rebuilds the facts regardless of their watermarks. Without an `output_dir`,
    this is a trial run that writes to a new scratch directory.
    """
    warehouse = Warehouse(spark, output_dir or create_scratch_dir(spark), target_name)
    staging = Staging.over(spark, source_dir)

    def write_results(table_name: str, results: DataFrame) -> None:
        warehouse.table(table_name, CHECK_TABLES[table_name]).replace(results)

    def load_and_test() -> None:
        try:
            warehouse.load_facts(staging, full_refresh=full_refresh)
        except DuplicateKeyError:
            write_results("model_tests", _run_model_checks(warehouse))
            raise
        write_results("model_tests", _run_model_checks(warehouse))

    try:
        with scratch_scope():
            run_concurrently(
                spark,
                lambda: write_results("source_tests", source_tests(spark, source_dir)),
                lambda: write_results(
                    "source_freshness", source_freshness(spark, source_dir, as_of)
                ),
                load_and_test,
            )
    finally:
        warehouse.control.close_pending()
    return warehouse.fact_report().select(
        "table_name",
        "status",
        "total_rows",
        "error_message",
        "target_name",
        "attributed_rows",
        "snapshot_rows",
        "watermark",
    )


def model_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both facts into a scratch directory, then run key tests on them and the staging models.

    A fact rejected for duplicate keys stays empty, and the tests show where the duplicates arise.
    """
    warehouse = Warehouse(spark, create_scratch_dir(spark))
    with suppress(DuplicateKeyError), scratch_scope():
        warehouse.load_facts(Staging.over(spark, source_dir))
    return _run_model_checks(warehouse)


def _run_model_checks(warehouse: Warehouse) -> DataFrame:
    """Run the key tests on the full stored state and on both facts."""
    state = warehouse.models.state()
    facts = {
        fact.name: warehouse.table(fact.name).read_or_empty(state.schema)
        for fact in FACTS
    }
    return check_models(state, facts)
