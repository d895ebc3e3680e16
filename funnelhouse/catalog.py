"""Registry of named queries and stored tables, used by the CLI and for SQL views."""

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.models import histories, phones, queries
from funnelhouse.plans import changes, ingestion, nightly, replays, versions
from funnelhouse.plans.facts import FACT_KEY, FACTS, STATE_FACT
from funnelhouse.plans.warehouse import CONTROL_TABLE, Warehouse
from funnelhouse.predictions import forecast, scores, themes
from funnelhouse.quality import (
    event_audits,
    exclusions,
    freshness,
    key_checks,
    master_audits,
)
from funnelhouse.reports import (
    channels,
    lifecycle,
    losses,
    markov,
    multi_touch,
    reach,
    relations,
    sales,
)
from funnelhouse.streaming import alerts, landing, leads, prospects, sessions

_QUERY_MODULES = (
    *(queries, histories, phones),
    *(nightly, ingestion, replays, changes),
    *(key_checks, freshness, master_audits, event_audits, exclusions),
    *(lifecycle, channels, multi_touch, markov, sales, losses, relations, reach),
    *(landing, prospects, leads, sessions, alerts),
    *(scores, forecast, themes),
)

# A query is a public function in these modules whose first parameters are `spark, source_dir`.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
}

FACTS_BY_NAME = {fact.name: fact for fact in (*FACTS, STATE_FACT)}

# Maps each warehouse table to its key columns.
STORED_TABLES = {
    **dict.fromkeys(FACTS_BY_NAME, (FACT_KEY,)),
    **nightly.CHECK_TABLES,
    CONTROL_TABLE: ("table_name",),
    versions.VERSIONS_TABLE: versions.VERSION_KEYS,
}


def register_views(
    spark: SparkSession,
    names: Iterable[str],
    source_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> None:
    """Register stored tables and queries as temporary views, skipping unknown names.

    If a name is both a table and a query, as with the checks, the stored table takes precedence
    when `warehouse_dir` is set.
    """
    for name in names:
        if warehouse_dir and name in STORED_TABLES:
            table = Warehouse(spark, warehouse_dir).table(name, STORED_TABLES[name])
            table.read().createOrReplaceTempView(name)
        elif source_dir and name in QUERIES:
            QUERIES[name](spark, source_dir).createOrReplaceTempView(name)
