"""Staging models for a single run, wired together so that shared inputs are computed once."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.models import attribution, snapshots
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.consolidation import CONSOLIDATED_COLUMNS, Needs, consolidate
from funnelhouse.models.events import parse_events
from funnelhouse.models.impact import Scope, find_affected_scope
from funnelhouse.models.state import ALL_STATE_COLUMNS, prospect_state
from funnelhouse.session import run_concurrently
from funnelhouse.sources.readers import Location
from funnelhouse.sources.schemas import EVENTS
from funnelhouse.sources.scratch import materialize


class Staging:
    """Prospect models built from the raw sources, for all prospects or only those in `scope`."""

    def __init__(self, call_center: CallCenter, scope: Scope | None = None):
        self.spark = call_center.spark
        self.call_center = call_center
        self._scope = scope

    @classmethod
    def over(cls, spark: SparkSession, location: Location) -> "Staging":
        """Create the models from all sources in a directory or in the named catalog tables."""
        return cls(CallCenter(spark, location))

    @cached_property
    def events(self) -> DataFrame:
        """Lifecycle events parsed into typed columns."""
        return parse_events(self.call_center.source(EVENTS))

    def as_loaded_before(self, cutoff: datetime) -> "Staging":
        """Return the models limited to events loaded by `cutoff`. Other sources are unfiltered."""
        return Staging(self.call_center.loaded_before(cutoff), self._scope)

    def affected_by(self, new_events: DataFrame) -> "Staging":
        """Return the models scoped to a superset of the prospects affected by `new_events`.

        The full history is still scanned, but only in-scope events are parsed and shuffled.
        """
        return Staging(self.call_center, find_affected_scope(self.events, new_events))

    def state(self, *columns: str) -> DataFrame:
        """Return the requested state columns for each prospect, or all columns by default."""
        names = list(dict.fromkeys(columns)) or ALL_STATE_COLUMNS
        return prospect_state(self.events, names, self._scope)

    def snapshot(self) -> DataFrame:
        """Return the prospects included in visit reporting, with their flags and dates."""
        state = self.state(*snapshots.PROSPECT_COLUMNS)
        return snapshots.build_snapshot_rows(
            snapshots.filter_reportable_prospects(state, self.call_center.acds)
        )

    def state_and_attribution(self) -> tuple[DataFrame, DataFrame]:
        """Return the materialized state used by attribution and each prospect's attributed lead."""
        state, candidate_leads = run_concurrently(
            self.spark,
            lambda: materialize(self.state(*attribution.PROSPECT_COLUMNS)),
            lambda: self.call_center.contending_leads,
        )
        return state, attribution.attribute_leads(
            state, self.call_center.acds, candidate_leads
        )

    def record(self, columns: Sequence[str] = CONSOLIDATED_COLUMNS) -> DataFrame:
        """Return `columns` of the consolidated prospect record, reading only events if possible."""
        state_columns = [column for column in columns if column in ALL_STATE_COLUMNS]
        if len(state_columns) == len(columns):
            return self.state(*columns)
        needs = Needs.of(columns)
        model_inputs = [
            *attribution.PROSPECT_COLUMNS,
            *snapshots.PROSPECT_COLUMNS,
            "booker_user",
        ]
        state, candidate_leads, bids = run_concurrently(
            self.spark,
            lambda: materialize(self.state(*state_columns, *model_inputs)),
            lambda: self.call_center.contending_leads if needs.leads else None,
            lambda: (
                materialize(self.call_center.campaign_bids) if needs.campaigns else None
            ),
        )
        return consolidate(state, self.call_center, columns, candidate_leads, bids)

    def with_creating_campaign(self, *columns: str) -> DataFrame:
        """Return each prospect's requested state columns and the campaign that created it."""
        state = self.state(*columns, "id_prospect", "booker_user")
        return self.call_center.with_creating_campaign(
            state, self.call_center.campaign_bids
        )
