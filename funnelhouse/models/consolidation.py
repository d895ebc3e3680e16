"""Build the consolidated record: one wide, denormalized row per prospect."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from funnelhouse.models.attribution import attribute_leads
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.snapshots import (
    filter_reportable_prospects,
    build_snapshot_rows,
)
from funnelhouse.models.state import ALL_STATE_COLUMNS

# Output columns mapped to their source columns in the attribution and snapshot models.
ATTRIBUTION_COLUMN_MAP = {
    "source_cdm": "source_cdm",
    "channel_cdm": "channel_cdm",
    "source_esp": "source_esp",
    "source_subcategory": "source_subcategory",
    "company_name": "company_name",
    "ds_campaign_type": "ds_campaign_type",
    "ds_origin_lead": "ds_origin",
    "campaign_name": "campaign_name",
    "criteria": "criteria",
    "ds_business_model": "ds_business_model",
}
SNAPSHOT_COLUMN_MAP = {
    "is_foto_criteria": "is_foto",
    "dh_foto_criteria": "dh_foto",
    "is_foto_criteria_online": "is_foto_online",
    "dh_foto_criteria_online": "dh_foto_online",
    "prospect_status_closing_hist": "closing_reason",
    "abreviation_his": "ds_acd",
}

CONSOLIDATED_COLUMNS = [
    *ALL_STATE_COLUMNS,
    *ATTRIBUTION_COLUMN_MAP,
    "campaign_creation",
    *SNAPSHOT_COLUMN_MAP,
]


class Needs(NamedTuple):
    """The upstream models, besides the state, that a set of output columns depends on."""

    leads: bool
    campaigns: bool
    snapshot: bool

    @classmethod
    def of(cls, columns: Sequence[str]) -> "Needs":
        """Return the model dependencies of the given columns."""
        column_groups = (
            ATTRIBUTION_COLUMN_MAP,
            ["campaign_creation"],
            SNAPSHOT_COLUMN_MAP,
        )
        return cls(*(not set(columns).isdisjoint(group) for group in column_groups))

    @property
    def masters(self) -> list[str]:
        """The master and lookup tables read by the required models."""
        required_by_table = {
            "acd_master": self.leads or self.snapshot,
            "origin_master": self.leads,
            "campaign_lists": self.leads or self.campaigns,
            "call_agents": self.campaigns,
        }
        return [name for name, is_required in required_by_table.items() if is_required]


def consolidate(
    state: DataFrame,
    call_center: CallCenter,
    columns: Sequence[str],
    lead_candidates: DataFrame | None,
    campaign_candidates: DataFrame | None,
) -> DataFrame:
    """Build `columns` from the materialized state and any required lead and campaign candidates.

    Every join input has at most one row per prospect, so no prospect is dropped or duplicated, and
    the wide DataFrame is partitioned once for all joins.
    """
    dependencies, join_inputs = Needs.of(columns), []
    if dependencies.leads:
        join_inputs.append(
            (
                attribute_leads(state, call_center.acds, lead_candidates),
                ATTRIBUTION_COLUMN_MAP,
            )
        )
    if dependencies.snapshot:
        join_inputs.append(
            (
                build_snapshot_rows(
                    filter_reportable_prospects(state, call_center.acds)
                ),
                SNAPSHOT_COLUMN_MAP,
            )
        )
    wide_df = (
        call_center.with_creating_campaign(state, campaign_candidates)
        if dependencies.campaigns
        else state
    )
    for right_df, column_map in join_inputs:
        select_exprs = (f"{source} AS {name}" for name, source in column_map.items())
        wide_df = wide_df.join(
            right_df.selectExpr("id_prospect", *select_exprs), "id_prospect", "left"
        )
    return wide_df.selectExpr(*columns)
