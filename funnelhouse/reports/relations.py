"""Reports on related prospects: duplicates of the same person and referral chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from funnelhouse.functions.parsing import parse_id
from funnelhouse.functions.text import not_blank
from funnelhouse.functions.times import seconds_between
from funnelhouse.models.staging import Staging
from funnelhouse.operators.graphs import find_forest_roots
from funnelhouse.operators.sequences import previous_value, with_running_aggregates
from funnelhouse.sources.readers import read_source
from funnelhouse.sources.scratch import materialize

DUPLICATE_REASON = "Duplicado"


def duplicate_prospects(
    spark: SparkSession, source_dir: str, within_days: int = 30
) -> DataFrame:
    """Return prospects created within `within_days` days of the same person's previous prospect."""
    person_col = "id_unique_intender"
    created_col = "dh_prospect_creation"
    prospects = (
        Staging.over(spark, source_dir)
        .state(
            "id_prospect", person_col, created_col, "prospect_status", "closing_reason"
        )
        .filter(not_blank(person_col) & isnotnull(created_col))
    )
    with_previous = with_running_aggregates(
        materialize(prospects),
        [person_col],
        [created_col, "id_prospect"],
        previous=previous_value(struct("id_prospect", "prospect_status", created_col)),
    )
    gap_seconds = seconds_between(f"previous.{created_col}", created_col)
    return with_previous.filter(gap_seconds <= within_days * 24 * 3600).select(
        "id_prospect",
        person_col,
        col("previous.id_prospect").alias("previous_prospect"),
        col("previous.prospect_status").alias("previous_status"),
        (gap_seconds.cast("double") / 3600).alias("gap_hours"),
        col("closing_reason").eqNullSafe(DUPLICATE_REASON).alias("closed_as_duplicate"),
    )


def referral_chain_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each profiled prospect with its referrer and the root of its referral chain.

    If there are several referrers, the smallest id is used. A chain that reaches a cycle has no root.
    """
    referrers = materialize(
        read_source(spark, source_dir, "contact_profiles")
        .withColumns(
            {"own": parse_id("sidprospecto"), "by": parse_id("srelacionadaprospectid")}
        )
        .selectExpr("stack(2, own, nullif(by, own), by, NULL) AS (node, parent)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    roots = find_forest_roots(referrers.filter("parent IS NOT NULL"))
    return referrers.join(roots, "node", "left").selectExpr(
        "node AS id_prospect",
        "parent AS referrer",
        "if(parent IS NULL, node, root) AS root_prospect",
        "if(parent IS NULL, 0, int(depth)) AS depth",
        "parent IS NOT NULL AND root IS NULL AS in_loop",
    )
