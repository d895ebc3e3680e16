"""Resolve the campaign that created each prospect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, upper, when

from funnelhouse.functions.columns import record
from funnelhouse.functions.parsing import parse_id_sql, parse_iso_timestamp_sql
from funnelhouse.functions.times import descending_time_key
from funnelhouse.operators.joins import broadcast_if_small
from funnelhouse.operators.merging import union_all

CREATION_COLUMNS = (
    "opportunity_number",
    "id_prospect",
    "campaign_creation",
    "dh_visit_crea",
)

# Criteria derived from the call-centre profiles.
PROFILE_CRITERIA = ("related", "first", "second", "fourth")

# Campaigns used only for internal call-centre routing, matched by name or by pattern.
OPERATIONAL_CAMPAIGNS = (
    "SP_PbkCalls",
    "SP_RunScript",
    "SP_AsignMkt",
    "SP_AsignManager",
    "SP_AsignOthers",
)
OPERATIONAL_PATTERN = "(?s)^SP.T[CS]"

# Campaigns containing this keyword handle referrals; the referring campaign is credited instead.
REFERRAL_WORD = "REFERIDO"

# The business line whose agents have no default campaign.
EXCLUDED_AGENT_LINE = "866"

UNIDENTIFIED_CAMPAIGN = "No Identificado"


def _commercial_campaign_sql(column: str) -> str:
    """Build SQL that returns the trimmed campaign, or null if it is blank or operational."""
    name = f"trim({column})"
    is_operational = (
        f"{name} IN {OPERATIONAL_CAMPAIGNS} OR {name} RLIKE '{OPERATIONAL_PATTERN}'"
    )
    return f"if({name} = '' OR {is_operational}, NULL, {name})"


TYPED_PROFILE_EXPRS = (
    f"{parse_id_sql('sidprospecto')} AS own_id",
    f"{parse_id_sql('srelacionadaprospectid')} AS related_id",
    f"{parse_iso_timestamp_sql('dfechacreavisita')} AS dh_visit_crea",
    f"{_commercial_campaign_sql('scampanacreacionprospecto')} AS creating",
    f"{_commercial_campaign_sql('srscampanaoriginal')} AS original",
    f"{_commercial_campaign_sql('campania')} AS handling",
    "srefercampanaorigen AS referring",
)


def _is_referral(column: str) -> Column:
    return upper(column).contains(REFERRAL_WORD)


def get_profile_campaigns(contact_profiles: DataFrame) -> DataFrame:
    """Return per prospect a (`campaign`, `dh_visit_crea`) struct for each of `PROFILE_CRITERIA`.

    - `related`: the earliest creation campaign among profiles that reference it as related.
    - `first`: its own earliest creation campaign; for a referral, the referring one even if null.
    - `second`: its earliest non-referral original campaign.
    - `fourth`: its latest current campaign.

    Null timestamps count as the latest. Each profile yields candidates for its own prospect and the
    related one, and a single aggregation takes the minimum candidate for all four criteria.
    """
    return min_candidates_per_prospect(_build_profile_candidates(contact_profiles))


def _build_profile_candidates(contact_profiles: DataFrame) -> DataFrame:
    unpivoted = contact_profiles.selectExpr(*TYPED_PROFILE_EXPRS).selectExpr(
        "*", "stack(2, true, own_id, false, related_id) AS (is_own, id_prospect)"
    )

    time = col("dh_visit_crea")
    is_own = col("is_own")
    creation_campaign = col("creating")
    earliest_first = record(undated=time.isNull(), time=time)
    latest_first = descending_time_key(time)

    def build_candidate(condition: Column, rank: Column, campaign: Column) -> Column:
        fields = record(
            rank=rank, unnamed=campaign.isNull(), campaign=campaign, dh_visit_crea=time
        )
        return when(condition, fields)

    credited_campaign = when(_is_referral("creating"), col("referring")).otherwise(
        creation_campaign
    )
    candidates = {
        "related": build_candidate(
            ~is_own & creation_campaign.isNotNull(), earliest_first, creation_campaign
        ),
        "first": build_candidate(
            is_own & creation_campaign.isNotNull(), earliest_first, credited_campaign
        ),
        "second": build_candidate(
            is_own & ~_is_referral("original"), earliest_first, col("original")
        ),
        "fourth": build_candidate(
            is_own & isnotnull("handling"), latest_first, col("handling")
        ),
    }
    return (
        unpivoted.dropna(subset="id_prospect")
        .withColumns(candidates)
        .select("id_prospect", *candidates)
    )


def min_candidates_per_prospect(candidates: DataFrame) -> DataFrame:
    """Return the minimum of each non-key column per `id_prospect`. Safe to re-aggregate."""
    return candidates.groupBy("id_prospect").agg(
        *(F.min(c).alias(c) for c in candidates.columns[1:])
    )


def unpivot_criteria(profile_campaigns: DataFrame) -> DataFrame:
    """Unpivot `get_profile_campaigns` output to one row per prospect and matched criterion."""
    return (
        profile_campaigns.withColumns(
            {c: col(c).dropFields("rank") for c in PROFILE_CRITERIA}
        )
        .unpivot("id_prospect", PROFILE_CRITERIA, "criterion", "choice")
        .filter("choice IS NOT NULL")
        .select("id_prospect", "criterion", "choice.campaign", "choice.dh_visit_crea")
    )


def campaign_bids(
    contact_profiles: DataFrame, prospect_campaigns: DataFrame
) -> DataFrame:
    """Return `get_profile_campaigns` output plus `listed`, the manual list's minimum campaign."""
    manual_campaigns = prospect_campaigns.select("id_prospecto", "campana_crea_real")
    candidates = [
        _build_profile_candidates(contact_profiles),
        manual_campaigns.toDF("id_prospect", "listed"),
    ]
    return min_candidates_per_prospect(union_all(candidates))


def with_agent_campaign(
    bookings: DataFrame, call_agents: DataFrame, campaign_lists: DataFrame
) -> DataFrame:
    """Add `id_user` (the upper-cased `booker_user`), that agent's `desk` and its `campaign`."""
    agent_desks = (
        call_agents.filter(
            f"campania_actual IS NOT NULL AND ln <> '{EXCLUDED_AGENT_LINE}'"
        )
        .groupBy(upper("matricula").alias("id_user"))
        .agg(F.min("campania_actual").alias("desk"))
    )
    desk_campaigns = (
        campaign_lists.filter("list_name = 'desks'")
        .groupBy(col("campana").alias("desk"))
        .agg(F.min("campana_altitude").alias("campaign"))
    )
    return (
        bookings.withColumn("id_user", upper("booker_user"))
        .join(broadcast_if_small(agent_desks), "id_user", "left")
        .join(broadcast_if_small(desk_campaigns), "desk", "left")
    )


def with_creation_campaign(prospects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add `campaign_creation` and `dh_visit_crea` to prospects that have their agent's campaign.

    A recorded campaign takes precedence; the fallback is the booking agent's default campaign.
    `dh_visit_crea` is coalesced across the profile criteria, regardless of the campaign's source.
    """
    priority_columns = (
        "related.campaign",
        "first.campaign",
        "second.campaign",
        "listed",
    )
    recorded_campaigns = candidates.select(
        "id_prospect",
        coalesce(*priority_columns, "fourth.campaign").alias("recorded_campaign"),
        coalesce(*(f"{c}.dh_visit_crea" for c in PROFILE_CRITERIA)).alias(
            "dh_visit_crea"
        ),
    )
    campaign = coalesce("recorded_campaign", "campaign", lit(UNIDENTIFIED_CAMPAIGN))
    return (
        prospects.join(recorded_campaigns, "id_prospect", "left")
        .withColumn("campaign_creation", campaign)
        .drop("id_user", "desk", "campaign", "recorded_campaign")
    )
