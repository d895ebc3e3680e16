"""Marketing channel and campaign performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    quarter,
    year,
    zeroifnull,
)

from funnelhouse.functions.columns import safe_divide
from funnelhouse.functions.parsing import parse_id
from funnelhouse.functions.times import truncate_to_month, truncate_to_quarter
from funnelhouse.models.attribution import ATTRIBUTION_DAYS
from funnelhouse.models.staging import Staging
from funnelhouse.operators.joins import flag_followed_within
from funnelhouse.reports.measures import outcome_counts

# Maps each funnel stage to the event feed that marks it as reached.
FUNNEL_STAGES = {
    "booked": "booked",
    "assigned": "assigned",
    "offered": "offer_sent",
    "installed": "installed",
}


def channel_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the prospects that ever reached each stage, by creation month, source and channel."""
    staging = Staging.over(spark, source_dir)
    state, attributed = staging.state_and_attribution()
    stage_flags = (
        staging.events.filter(col("feed").isin(*FUNNEL_STAGES.values()))
        .groupBy("id_prospect")
        .agg(
            *(
                expr(f"bool_or(feed = '{feed}') AS {s}")
                for s, feed in FUNNEL_STAGES.items()
            )
        )
    )
    return (
        state.select(
            "id_prospect", truncate_to_month("dh_prospect_creation").alias("month")
        )
        .join(attributed, "id_prospect", "left")
        .join(stage_flags, "id_prospect", "left")
        .groupBy("month", "source_cdm", "channel_cdm")
        .agg(
            count("*").alias("prospects"),
            *(count_if(s).alias(s) for s in FUNNEL_STAGES),
        )
        .withColumn("install_rate", safe_divide("installed", "prospects"))
    )


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quarterly installs per creating campaign, with share and quarter-on-quarter change."""
    quarterly_counts = (
        Staging.over(spark, source_dir)
        .with_creating_campaign("is_installed", "dh_prospect_creation")
        .filter("dh_prospect_creation IS NOT NULL")
        .groupBy(
            truncate_to_quarter("dh_prospect_creation").alias("quarter"),
            "campaign_creation",
        )
        .agg(*outcome_counts())
    )
    quarter_index = year("quarter") * 4 + quarter("quarter")
    campaign_window = Window.partitionBy("campaign_creation").orderBy(quarter_index)
    prev_quarter_installs = zeroifnull(
        F.sum("installed").over(campaign_window.rangeBetween(-1, -1))
    )
    quarter_total_installs = F.sum("installed").over(Window.partitionBy("quarter"))
    return quarterly_counts.withColumns(
        {
            "install_rate": safe_divide("installed", "prospects"),
            "install_share": safe_divide("installed", quarter_total_installs),
            "installed_change": col("installed") - prev_quarter_installs,
        }
    )


def lead_conversion_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 100-day contact-to-prospect conversion rate by month and channel."""
    staging = Staging.over(spark, source_dir)
    creations = staging.state("id_easy_code", "dh_prospect_creation").select(
        parse_id("id_easy_code").alias("id_easy_code"),
        col("dh_prospect_creation").alias("time"),
    )
    leads = staging.call_center.eligible_leads.filter(
        "dh_campaign_entry IS NOT NULL"
    ).selectExpr("id_easy_code", "dh_campaign_entry AS time", "channel_cdm")
    return (
        flag_followed_within(
            leads, creations, "id_easy_code", "time", ATTRIBUTION_DAYS, "converts"
        )
        .groupBy(
            truncate_to_month("time").alias("month"), "channel_cdm", "id_easy_code"
        )
        .agg(count("*").alias("leads"), bool_or("converts").alias("converts"))
        .groupBy("month", "channel_cdm")
        .agg(
            F.sum("leads").alias("leads"),
            count("*").alias("people"),
            count_if("converts").alias("converted"),
        )
        .withColumn("conversion_rate", safe_divide("converted", "people"))
    )
