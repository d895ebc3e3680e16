"""Call centre models: the part of a run that doesn't depend on lifecycle events."""

from functools import cached_property

from pyspark.sql import DataFrame

from funnelhouse.models import attribution, campaigns, leads, masters
from funnelhouse.models.contacts import map_to_contacts
from funnelhouse.operators.merging import union_all
from funnelhouse.sources.readers import Sources
from funnelhouse.sources.schemas import CAMPAIGN_SOURCES, LEAD_SOURCES
from funnelhouse.sources.scratch import materialize


class CallCenter(Sources):
    """A run's raw sources, plus the master data, leads and campaign records derived from them."""

    @cached_property
    def acds(self) -> DataFrame:
        """The validity periods of the ACDs (phone routing lines)."""
        return masters.build_acd_periods(self.source("acd_master"))

    @cached_property
    def origins(self) -> DataFrame:
        """The validity periods of the web origins."""
        return masters.build_origin_periods(self.source("origin_master"))

    def contacts(self, *source_names: str) -> DataFrame:
        """Union the contacts from the given lead sources, or from all four by default."""
        return union_all(
            map_to_contacts(self.source(name), name)
            for name in source_names or LEAD_SOURCES
        )

    def enrich(self, contacts: DataFrame) -> DataFrame:
        """Enrich batch or streaming contacts with master data to produce leads."""
        campaign_lists = self.source("campaign_lists")
        return leads.enrich_contacts(contacts, self.acds, self.origins, campaign_lists)

    @cached_property
    def attributable_leads(self) -> DataFrame:
        """The leads eligible for attribution, including duplicates, for steps that deduplicate."""
        return leads.attributable_leads(self.enrich(self.contacts()))

    @property
    def eligible_leads(self) -> DataFrame:
        """The distinct leads eligible for attribution."""
        return self.attributable_leads.distinct()

    def contenders_among(self, contacts: DataFrame) -> DataFrame:
        """Build the candidate leads for attribution from the given contacts."""
        return attribution.contending_leads(
            leads.attributable_leads(self.enrich(contacts))
        )

    @cached_property
    def contending_leads(self) -> DataFrame:
        """The candidate leads for attribution, materialized on first access."""
        return materialize(self.contenders_among(self.contacts()))

    @property
    def campaign_bids(self) -> DataFrame:
        """Each prospect's top campaign candidates from the profiles and the manual campaign list."""
        return campaigns.campaign_bids(*map(self.source, CAMPAIGN_SOURCES))

    def with_agent_campaign(self, bookings: DataFrame) -> DataFrame:
        """Add the default campaign of the agent in `booker_user`."""
        campaign_lists = self.source("campaign_lists")
        return campaigns.with_agent_campaign(
            bookings, self.source("call_agents"), campaign_lists
        )

    def with_creating_campaign(
        self, prospects: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Add the campaign that created each prospect, given candidates from `campaign_bids`."""
        return campaigns.with_creation_campaign(
            self.with_agent_campaign(prospects), candidates
        )
