"""Reconciliation of stored facts with late-arriving rows and master data corrections."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull

from funnelhouse.models.staging import Staging
from funnelhouse.models.stored import Changes, Position
from funnelhouse.operators.merging import TOMBSTONE_COLUMN, diff_by_key, align_to_schema
from funnelhouse.plans.facts import (
    FACT_KEY,
    FACTS,
    Fact,
    get_fact_columns,
    with_load_metadata,
)
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.sources.scratch import materialize
from funnelhouse.sources.tables import KeyedTable


def repair_facts(
    warehouse: Warehouse,
    staging: Staging,
    facts: Sequence[Fact] = FACTS,
    extra_columns: Mapping[str, Column] | None = None,
) -> None:
    """Update each fact to match a full rebuild, ignoring watermarks.

    Each fact records the stored models' position at its last sync, and the prospects affected
    since then are recomputed. Only changed rows are written, with `extra_columns` added.
    Facts at the same position reuse the same change set.
    """
    columns = get_fact_columns(facts)
    changes_by_position: dict[str, Changes | None] = {}

    def repair_fact(fact: Fact, table: KeyedTable) -> None:
        position = get_last_synced_position(fact, table)
        position_key = json.dumps(position, sort_keys=True)
        # A new table with every column also serves as the materialized changes for the other facts.
        can_reuse_table = not table.exists() and set(fact.columns) == set(columns)
        if position_key in changes_by_position:
            changes = changes_by_position[position_key]
        else:
            warehouse.models.catch_up(staging.call_center, columns)
            changes = warehouse.models.changes(staging.call_center, columns, position)
            if changes and len(facts) > 1 and not can_reuse_table:
                changes_df = changes.rows.selectExpr(*changes.open_columns(columns))
                changes = replace(changes, rows=materialize(changes_df))
            changes_by_position[position_key] = changes
        if changes:
            merge_changes(fact, table, changes, extra_columns)
            if can_reuse_table:
                changes_by_position[position_key] = replace(changes, rows=table.read())

    warehouse.load_each(facts, repair_fact)


def get_last_synced_position(fact: Fact, table: KeyedTable) -> Position | None:
    """Return the position at which the table was last in sync with this fact, or None."""
    version = table.version()
    if version.notes.get("columns") != list(fact.columns):
        return None
    stored_columns = {field["name"] for field in version.schema["fields"]}
    return (
        version.notes["position"] if stored_columns.issuperset(fact.columns) else None
    )


def merge_changes(
    fact: Fact,
    table: KeyedTable,
    changes: Changes,
    extra_columns: Mapping[str, Column] | None = None,
) -> None:
    """Merge the changed rows and record the new position in a single commit.

    Columns that cannot have changed skip the shuffle and diff, and are fetched for changed rows.
    """
    changes_df = changes.rows.selectExpr(*changes.open_columns(fact.columns))
    if table.exists():
        stored_df = align_to_schema(changes.restrict(table.read()), changes_df.schema)
        changes_df = (
            diff_by_key(stored_df, changes_df, FACT_KEY)
            .select(
                coalesce("new", "old").alias("row"),
                isnull("new").alias(TOMBSTONE_COLUMN),
            )
            .select("row.*", TOMBSTONE_COLUMN)
        )
        changes_df = changes.widen(changes_df).selectExpr(
            *fact.columns, TOMBSTONE_COLUMN
        )
    commit_metadata = {"position": changes.position, "columns": list(fact.columns)}
    table.merge(with_load_metadata(changes_df, extra_columns), notes=commit_metadata)
