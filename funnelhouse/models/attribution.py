"""First-touch attribution of prospects to leads.

Criterion 1 matches a lead to a prospect on contact code; criterion 2 matches on the lead's prospect
id. The `match_*` functions return all matching pairs, while `attribute_leads` selects each
prospect's top-ranked lead without generating those pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    isnotnull,
    struct,
    when,
)

from funnelhouse.functions.columns import all_of
from funnelhouse.functions.parsing import parse_id
from funnelhouse.functions.text import (
    contains_none,
    is_null_or_not_in,
    normalize_text,
    not_blank,
)
from funnelhouse.functions.times import interval
from funnelhouse.models.leads import CALLBACK_CHANNEL, HAS_ORIGIN, LEAD_COLUMNS
from funnelhouse.operators.joins import (
    effective_dated_lookup,
    join_many_to_many,
    join_skewed,
)
from funnelhouse.operators.ranking import first_per_key
from funnelhouse.operators.sequences import join_asof_forward
from funnelhouse.session import run_concurrently
from funnelhouse.sources.scratch import materialize

# State columns required for attribution.
PROSPECT_COLUMNS = """
    id_prospect opportunity_number id_easy_code dh_prospect_creation ds_acd
""".split()

ATTRIBUTION_COLUMNS = """
    opportunity_number id_prospect source_table source_cdm channel_cdm source_esp
    source_subcategory company_name ds_campaign_type dh_prospect_creation ds_origin campaign_name
    ds_business_model dh_campaign_entry criteria
""".split()

# Leads rank by earliest entry time; the remaining columns are tie-breakers. Nulls sort last.
LEAD_RANKING_COLUMNS = """
    dh_campaign_entry source_table source_cdm channel_cdm source_esp source_subcategory
    company_name ds_campaign_type ds_origin campaign_name ds_business_model
""".split()

# Packs a lead into a struct that sorts in ranking order.
LEAD_SORT_KEY_SQL = (
    "struct("
    + ", ".join(f"{c} IS NULL AS no_{c}, {c}" for c in LEAD_RANKING_COLUMNS)
    + ")"
)

# Lookback window: a lead can be credited for a prospect created up to this many days after it.
ATTRIBUTION_DAYS = 100
FIRST_ATTRIBUTED_YEAR = 2017

# Codes of ACDs whose prospects are never matched by contact code.
UNMATCHED_ACD_CODES = ("-900", "66188", "66419", "60051", "66988")

# Ids of ACDs whose leads need an origin to be matched by prospect id.
ORIGIN_DEPENDENT_ACD_IDS = (21, 26, 132, 10)

# The campaign that identifies script-generated contacts.
SCRIPT_CAMPAIGN = "SP_RunScript"

# Columns selected from the prospect side and the lead side of a match.
PROSPECT_SIDE_COLUMNS = ["id_prospect", "opportunity_number", "dh_prospect_creation"]
LEAD_SIDE_COLUMNS = [name for name in LEAD_COLUMNS if name != "id_prospect"]
_MATCH_COLUMNS = [*PROSPECT_SIDE_COLUMNS, *LEAD_SIDE_COLUMNS]

# Candidate leads are ranked within groups defined by these keys.
_CANDIDATE_GROUP_KEYS = ("criterion", "match_key", "entered")


def _join_marketing_acds(prospects: DataFrame, acds: DataFrame, how: str) -> DataFrame:
    """Join recent prospects to marketing ACDs on the ACD name in effect at prospect creation."""
    return effective_dated_lookup(
        prospects.filter(f"year(dh_prospect_creation) >= {FIRST_ATTRIBUTED_YEAR}"),
        acds.filter(contains_none("channel_cdm", [CALLBACK_CHANNEL])),
        "acd",
        on=normalize_text("ds_acd") == normalize_text("acd.name"),
        at="dh_prospect_creation",
        how=how,
    )


def get_opportunity_acds(prospects: DataFrame, acds: DataFrame) -> DataFrame:
    """Return prospects eligible for attribution, one row per distinct ACD code and channel."""
    return (
        _join_marketing_acds(prospects, acds, "inner")
        .select(
            "opportunity_number",
            "id_prospect",
            "id_easy_code",
            "dh_prospect_creation",
            "acd.acd_code",
            "acd.channel_cdm",
        )
        .distinct()
    )


def filter_eligible_for_prospect_match(
    prospects: DataFrame, acds: DataFrame
) -> DataFrame:
    """Return one row per prospect eligible for criterion 2, which requires a valid ACD."""
    return _join_marketing_acds(prospects, acds, "semi")


def filter_eligible_for_code_match(prospects: DataFrame, acds: DataFrame) -> DataFrame:
    """Return one row per prospect eligible for criterion 1, with a numeric `id_easy_code`."""
    eligible_acds = acds.filter(is_null_or_not_in("acd_code", UNMATCHED_ACD_CODES))
    return _with_numeric_code(_join_marketing_acds(prospects, eligible_acds, "semi"))


def _with_numeric_code(prospects: DataFrame) -> DataFrame:
    return prospects.withColumn("id_easy_code", parse_id("id_easy_code")).filter(
        "id_easy_code <> 0"
    )


def get_code_candidates(leads: DataFrame) -> DataFrame:
    """Return leads eligible for criterion 1: not script-generated, with all required attributes."""
    is_complete = all_of(
        map(not_blank, ("source_esp", "company_name", "ds_campaign_type"))
    )
    return leads.filter(is_complete & (col("campaign_name") != SCRIPT_CAMPAIGN))


def get_prospect_candidates(leads: DataFrame) -> DataFrame:
    """Return leads eligible for criterion 2."""
    return get_code_candidates(leads).filter(_has_valid_prospect_reference())


def _has_valid_prospect_reference() -> Column:
    has_required_origin = is_null_or_not_in(
        "id_num_acd", ORIGIN_DEPENDENT_ACD_IDS
    ) | expr(HAS_ORIGIN)
    return isnotnull("id_prospect") & has_required_origin


def earliest_lead_time() -> Column:
    """Return the earliest lead entry time within the prospect's lookback window."""
    return col("dh_prospect_creation") - interval(days=ATTRIBUTION_DAYS)


def match_by_code(prospect_acds: DataFrame, leads: DataFrame) -> DataFrame:
    """Return all criterion 1 pairs.

    The time window has no upper bound, so any lead entered after prospect creation also matches.
    """
    prospects = _with_numeric_code(
        prospect_acds.filter(is_null_or_not_in("acd_code", UNMATCHED_ACD_CODES))
    )
    join_inputs = run_concurrently(
        leads.sparkSession,
        lambda: materialize(get_code_candidates(leads).drop("id_prospect")),
        lambda: materialize(prospects.select(*PROSPECT_SIDE_COLUMNS, "id_easy_code")),
    )
    pairs = join_many_to_many(*join_inputs, ["id_easy_code"])
    return pairs.filter(col("dh_campaign_entry") >= earliest_lead_time()).select(
        *_MATCH_COLUMNS
    )


def match_by_prospect(prospect_acds: DataFrame, leads: DataFrame) -> DataFrame:
    """Return all criterion 2 pairs, with no time constraint."""
    prospects = prospect_acds.select(*PROSPECT_SIDE_COLUMNS)
    pairs = join_skewed(get_prospect_candidates(leads), prospects, ["id_prospect"])
    return pairs.select(*_MATCH_COLUMNS)


def build_keyed_candidates(leads: DataFrame) -> DataFrame:
    """Return one row per lead and eligible `criterion`; `match_key` is its code or prospect id."""
    return (
        get_code_candidates(leads)
        .withColumn(
            "id_prospect", when(_has_valid_prospect_reference(), col("id_prospect"))
        )
        .selectExpr(
            "*", "stack(2, 1, id_easy_code, 2, id_prospect) AS (criterion, match_key)"
        )
        .filter(
            "match_key IS NOT NULL AND (criterion = 2 OR dh_campaign_entry IS NOT NULL)"
        )
    )


def contending_leads(leads: DataFrame) -> DataFrame:
    """Return the candidate leads for attribution, independent of which prospects exist.

    Each `lead` is ranked within its contact code and `entered` time for criterion 1, and within its
    prospect id for criterion 2. Ranking is deferred to the shuffles that `attribute_leads` already
    needs, so this step adds no shuffle.
    """
    entry_time = expr("if(criterion = 1, dh_campaign_entry, NULL)")
    candidates = build_keyed_candidates(leads).withColumn("entered", entry_time)
    return candidates.select(
        *_CANDIDATE_GROUP_KEYS, struct(*LEAD_RANKING_COLUMNS).alias("lead")
    )


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the top-ranked lead per `contending_leads` group. Attribution results are unaffected."""
    best_leads = _get_best_lead_per_key(
        candidates.select(*_CANDIDATE_GROUP_KEYS, "lead.*"), _CANDIDATE_GROUP_KEYS
    )
    return best_leads.select(
        *_CANDIDATE_GROUP_KEYS, struct(*LEAD_RANKING_COLUMNS).alias("lead")
    )


def _get_best_lead_per_key(leads: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_key(
        leads, keys, [asc_nulls_last(column) for column in LEAD_RANKING_COLUMNS]
    )


def get_match_keys(prospects: DataFrame) -> DataFrame:
    """Return the distinct `match_key` values on which candidate leads can join these prospects."""
    keys = explode(array(parse_id("id_easy_code"), "id_prospect")).alias("match_key")
    return prospects.select(keys).distinct()


def attribute_leads(
    prospects: DataFrame, acds: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each prospect's first qualifying lead, preferring criterion 1 over criterion 2.

    Criterion 1 uses an as-of join to find the code's first lead at or after `earliest_lead_time`.
    `prospects` and `candidates` are read several times and should be materialized.
    """
    code_prospects = filter_eligible_for_code_match(prospects, acds).select(
        *PROSPECT_SIDE_COLUMNS,
        col("id_easy_code").alias("match_key"),
        earliest_lead_time().alias("entered"),
    )
    code_leads = candidates.filter("criterion = 1").select(
        *_CANDIDATE_GROUP_KEYS, "lead.*"
    )
    code_leads = code_leads.withColumn("lead", expr(LEAD_SORT_KEY_SQL))
    by_code = join_asof_forward(
        code_prospects, code_leads, "match_key", "entered", "lead"
    ).select("*", "lead.*")
    prospect_leads = candidates.filter("criterion = 2").selectExpr(
        "match_key AS id_prospect", "lead.*"
    )
    by_prospect = filter_eligible_for_prospect_match(prospects, acds).select(
        *PROSPECT_SIDE_COLUMNS
    )
    by_prospect = by_prospect.join(
        _get_best_lead_per_key(prospect_leads, ["id_prospect"]), "id_prospect"
    )
    match_columns = [*PROSPECT_SIDE_COLUMNS, *LEAD_RANKING_COLUMNS]
    matches = by_code.selectExpr(*match_columns, "'CRITERIA 1' AS criteria").union(
        by_prospect.selectExpr(*match_columns, "'CRITERIA 2' AS criteria")
    )
    return first_per_key(matches, ["id_prospect"], ["criteria"]).selectExpr(
        *ATTRIBUTION_COLUMNS
    )
