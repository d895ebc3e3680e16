"""Find the prospects affected by new events, and the events needed to recompute them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelhouse.models.closures import IS_OPPORTUNITY_LINK
from funnelhouse.operators.joins import prefilter_by_keys
from funnelhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Scope:
    """Materialized ids and opportunity numbers of the prospects to recompute."""

    prospects: DataFrame
    opportunities: DataFrame

    def own_events(self, events: DataFrame) -> DataFrame:
        """Prefilter events by in-scope prospect id. May return a superset."""
        return prefilter_by_keys(events, self.prospects)

    def linked_events(self, events: DataFrame) -> DataFrame:
        """Prefilter events by in-scope opportunity, to resolve closures. May return a superset."""
        return prefilter_by_keys(events, self.opportunities)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter a DataFrame keyed by `id_prospect` to exactly the in-scope prospects."""
        # Spark would push a semi-join below the per-prospect aggregation and shuffle the raw events.
        return df.join(self.prospects, "id_prospect")


def find_affected_scope(events: DataFrame, new_events: DataFrame) -> Scope:
    """Return a superset of the prospects affected by `new_events`, a subset of `events`.

    A closure affects the prospect it references and those created on its opportunity. A creation
    event in turn activates its opportunity's closures, whichever prospect they reference.
    """
    links = events.filter(IS_OPPORTUNITY_LINK)
    affected_links = prefilter_by_keys(links, _get_linked_opportunities(new_events))
    ids = new_events.select("id_prospect").union(affected_links.select("id_prospect"))
    prospects = materialize(ids.filter("id_prospect IS NOT NULL").distinct())
    return Scope(
        prospects,
        materialize(_get_linked_opportunities(prefilter_by_keys(events, prospects))),
    )


def _get_linked_opportunities(events: DataFrame) -> DataFrame:
    return events.filter(IS_OPPORTUNITY_LINK).select("opportunity_number").distinct()
