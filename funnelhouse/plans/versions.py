"""SCD Type 2 history of the reportable visits, so that past reports can be reproduced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, struct, when

from funnelhouse.models.staging import Staging
from funnelhouse.operators.ranking import first_per_key
from funnelhouse.plans.facts import FACT_KEY
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.sources.tables import KeyedTable

VERSIONS_TABLE = "snapshot_versions"
VERSION_KEYS = (FACT_KEY, "version")

# Tracked columns, mapped to their source columns in the consolidated record.
_TRACKED = {
    FACT_KEY: FACT_KEY,
    "prospect_status": "prospect_status",
    "cost_center": "cost_center",
    "dh_foto": "dh_foto_criteria",
    "dh_foto_online": "dh_foto_criteria_online",
}
_RECORD_COLUMNS = (*_TRACKED.values(), "is_foto_criteria")


def get_versions_table(warehouse: Warehouse) -> KeyedTable:
    """Return the versions table; rows are valid from `from_run` until `to_run` (exclusive)."""
    return warehouse.table(VERSIONS_TABLE, VERSION_KEYS)


def record_versions(warehouse: Warehouse, staging: Staging, run_number: int) -> None:
    """Close outdated versions and insert new ones in a single merge, as of `run_number`.

    A prospect that drops out of the snapshot has no open version until it returns. Only prospects
    affected since the last run are compared. Raises `ValueError` if a later run has been recorded.
    """
    table = get_versions_table(warehouse)
    sources = staging.call_center
    commit_metadata = table.version().notes
    if run_number < commit_metadata.get("run", run_number):
        raise ValueError(
            f"run {commit_metadata['run']} has been recorded, so run {run_number} cannot be"
        )
    with warehouse.control.audited(VERSIONS_TABLE, table):
        warehouse.models.catch_up(sources, _RECORD_COLUMNS)
        if changes := warehouse.models.changes(
            sources, _RECORD_COLUMNS, commit_metadata.get("position")
        ):
            tracked_columns = (
                col(column).alias(name) for name, column in _TRACKED.items()
            )
            visits = changes.rows.dropna(subset="is_foto_criteria").select(
                *tracked_columns
            )
            template_df = visits.selectExpr(
                "*", "0 AS version", "0 AS from_run", "0 AS to_run"
            )
            history = changes.restrict(table.read_or_empty(template_df.schema))
            commit_metadata = {"position": changes.position, "run": run_number}
            table.merge(
                _build_scd2_updates(history, visits, run_number), notes=commit_metadata
            )


def _build_scd2_updates(
    history: DataFrame, visits: DataFrame, run_number: int
) -> DataFrame:
    """Build the upserts that close open versions differing from `visits` and insert new ones."""
    tracked_values = struct(*visits.columns)
    latest_versions = first_per_key(history, [FACT_KEY], [desc("version")]).select(
        FACT_KEY,
        when(isnull("to_run"), tracked_values).alias("old"),
        "version",
        "from_run",
    )
    closed_version_sql = f"old, version, from_run, {run_number:d}"
    new_version_sql = f"new, coalesce(version, 0) + 1, {run_number:d}, NULL"
    return (
        latest_versions.join(
            visits.select(FACT_KEY, tracked_values.alias("new")), FACT_KEY, "full"
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            f"stack(2, {closed_version_sql}, {new_version_sql}) AS (held, version, from_run, to_run)"
        )
        .dropna(subset="held")
        .select("held.*", "version", "from_run", "to_run")
        .select(*VERSION_KEYS, *visits.drop(FACT_KEY).columns, "from_run", "to_run")
    )
