"""Identity resolution by phone number: household clustering and lead matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    posexplode,
    size,
    when,
)

from funnelhouse.functions.parsing import parse_id
from funnelhouse.functions.text import digits_only
from funnelhouse.functions.times import period_index
from funnelhouse.models import attribution
from funnelhouse.models.call_center import CallCenter
from funnelhouse.models.contacts import HAS_CONTACT_CODE, PHONE_COLUMNS
from funnelhouse.models.leads import filter_marketing_leads
from funnelhouse.models.staging import Staging
from funnelhouse.operators.graphs import connected_components
from funnelhouse.operators.joins import (
    broadcast_if_small,
    join_many_to_many,
    join_skewed,
)
from funnelhouse.operators.merging import union_all
from funnelhouse.operators.ranking import first_per_key, top_n_per_key
from funnelhouse.operators.sequences import running_min, with_running_aggregates
from funnelhouse.session import run_concurrently
from funnelhouse.sources.readers import read_source
from funnelhouse.sources.scratch import materialize

MIN_PHONE_DIGITS = 9

# Numbers shared by more contact codes than this are treated as switchboards and never matched.
MAX_HOUSEHOLD_CODES = 10

# Numbers provided by more prospects than this are treated as dealer numbers and never matched.
MAX_HOUSEHOLD_PROSPECTS = 10

# The displayed, first and second phone are attribution criteria 3, 4 and 5.
_FIRST_PHONE_CRITERION = 3

_MATCHED_LEAD_COLUMNS = [*attribution.LEAD_SIDE_COLUMNS, "third_criteria"]


def explode_phones(contacts: DataFrame) -> DataFrame:
    """Explode to one row per digits-only `phone`; `phone_place` is its `PHONE_COLUMNS` index."""
    phones = posexplode(array(*map(digits_only, PHONE_COLUMNS))).alias(
        "phone_place", "phone"
    )
    return contacts.select("*", phones).filter("phone <> ''")


def _is_valid_phone() -> Column:
    return (length("phone") >= MIN_PHONE_DIGITS) & col("phone").rlike("[1-9]")


def _get_phone_code_pairs(contacts: DataFrame) -> DataFrame:
    """Return the distinct pairs of valid phone number and contact code."""
    contact_phones = explode_phones(contacts.filter(HAS_CONTACT_CODE))
    return (
        contact_phones.filter(_is_valid_phone())
        .select("phone", "id_easy_code")
        .distinct()
    )


def get_household_phones(contacts: DataFrame) -> DataFrame:
    """Return valid, non-switchboard numbers with the contact `codes` that use them.

    Codes per number are capped before aggregating, which is enough to detect a switchboard
    without sending all of its rows to one task.
    """
    return (
        top_n_per_key(
            _get_phone_code_pairs(contacts),
            ["phone"],
            ["id_easy_code"],
            MAX_HOUSEHOLD_CODES + 1,
        )
        .groupBy("phone")
        .agg(collect_list("id_easy_code").alias("codes"))
        .filter(size("codes") <= MAX_HOUSEHOLD_CODES)
    )


def contact_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster contact codes transitively by shared phones; the smallest code is the cluster id."""
    contacts = CallCenter(spark, source_dir).contacts()
    edges = get_household_phones(contacts).selectExpr(
        "explode(codes) AS a", "array_min(codes) AS b"
    )
    members = connected_components(edges).selectExpr(
        "node AS id_easy_code", "component AS cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered = (
        contacts.filter(HAS_CONTACT_CODE)
        .select("id_easy_code")
        .distinct()
        .join(members, "id_easy_code", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "id_easy_code"))
    )
    return join_skewed(clustered, cluster_sizes, ["cluster_id"], "left").selectExpr(
        "id_easy_code", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )


def _get_lead_phones(call_center: CallCenter) -> DataFrame:
    """Return one row per timestamped lead and `phone`, with that phone's `criteria`."""
    leads = attribution.get_code_candidates(
        filter_marketing_leads(call_center.enrich(call_center.contacts()))
    )
    return (
        explode_phones(leads.filter("third_criteria IS NOT NULL"))
        .selectExpr(
            *_MATCHED_LEAD_COLUMNS,
            "phone",
            f"'CRITERIA ' || (phone_place + {_FIRST_PHONE_CRITERION}) AS criteria",
        )
        .withColumn(
            "period", period_index("third_criteria", attribution.ATTRIBUTION_DAYS)
        )
    )


def _get_household_leads(call_center: CallCenter) -> DataFrame:
    """Return one row per timestamped lead, `phone` and other code (`own_code`) using that phone."""
    return (
        join_skewed(
            _get_lead_phones(call_center),
            get_household_phones(call_center.contacts()),
            ["phone"],
        )
        .withColumn("own_code", explode("codes"))
        .drop("codes")
        .filter("id_easy_code IS DISTINCT FROM own_code")
    )


def _explode_prospect_periods(prospects: DataFrame, acds: DataFrame) -> DataFrame:
    """Explode each eligible prospect into the two periods that its attribution window spans."""
    creation_period = period_index("dh_prospect_creation", attribution.ATTRIBUTION_DAYS)
    return attribution.filter_eligible_for_prospect_match(prospects, acds).select(
        *attribution.PROSPECT_SIDE_COLUMNS,
        parse_id("id_easy_code").alias("own_code"),
        posexplode(array(creation_period, creation_period - 1)).alias(
            "periods_back", "period"
        ),
    )


def match_by_phone(prospects: DataFrame, call_center: CallCenter) -> DataFrame:
    """Match prospects to leads with other contact codes, returning one row per shared phone.

    Each lead is first expanded to the few other codes that share its numbers. The join key
    includes the period as well as the code, to avoid joining a code's entire history.
    """
    join_inputs = run_concurrently(
        call_center.spark,
        lambda: materialize(_get_household_leads(call_center)),
        lambda: materialize(_explode_prospect_periods(prospects, call_center.acds)),
    )
    return _join_within_window(*join_inputs, "own_code")


def _join_within_window(leads: DataFrame, prospects: DataFrame, key: str) -> DataFrame:
    in_window = col("third_criteria").between(
        attribution.earliest_lead_time(), col("dh_prospect_creation")
    )
    return (
        join_many_to_many(leads, prospects, [key, "period"])
        .filter(in_window)
        .select(
            *attribution.PROSPECT_SIDE_COLUMNS,
            *_MATCHED_LEAD_COLUMNS,
            "phone",
            "criteria",
        )
    )


def _filter_private_given_phones(
    given_phones: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return each prospect's valid phone numbers, excluding switchboard and dealer numbers."""
    valid_phones = materialize(
        given_phones.select(
            col("id_prospecto").alias("id_prospect"),
            digits_only("telefono").alias("phone"),
        )
        .filter((col("id_prospect") != 0) & _is_valid_phone())
        .distinct()
    )
    limits = (valid_phones, MAX_HOUSEHOLD_PROSPECTS), (
        _get_phone_code_pairs(contacts),
        MAX_HOUSEHOLD_CODES,
    )
    over_limit = [
        pairs.groupBy("phone").count().filter(f"count > {limit}")
        for pairs, limit in limits
    ]
    excluded_phones = materialize(union_all(over_limit).select("phone"))
    return materialize(
        join_skewed(
            valid_phones, broadcast_if_small(excluded_phones), ["phone"], "anti"
        )
    )


def match_by_given_phone(
    prospects: DataFrame, given_phones: DataFrame, call_center: CallCenter
) -> DataFrame:
    """Match prospects to leads on `given_phones`, with one row per matching lead phone column."""
    private_phones = _filter_private_given_phones(given_phones, call_center.contacts())
    prospect_phones = join_skewed(
        private_phones,
        _explode_prospect_periods(prospects, call_center.acds),
        ["id_prospect"],
    )
    join_inputs = run_concurrently(
        call_center.spark,
        lambda: materialize(_get_lead_phones(call_center).filter(_is_valid_phone())),
        lambda: materialize(prospect_phones),
    )
    return _join_within_window(*join_inputs, "phone")


def _deduplicate_by_best_criterion(pairs: DataFrame) -> DataFrame:
    return first_per_key(
        pairs, ["id_prospect", *_MATCHED_LEAD_COLUMNS], ["criteria", "phone"]
    )


def attribute_by_phone(prospects: DataFrame, call_center: CallCenter) -> DataFrame:
    """Return each prospect's best `match_by_phone` lead without generating all matching pairs.

    Leads and prospects are unioned into one timeline per code and period. Running minimums find
    the best lead up to the prospect's creation in the creation period, and the best lead from the
    start of the attribution window in the previous period.
    """
    is_creation_period = col("periods_back") == 0
    window_end = when(is_creation_period, col("dh_prospect_creation"))
    # `turn` breaks timestamp ties so that leads exactly on a window boundary are included.
    window_bounds = _explode_prospect_periods(prospects, call_center.acds).withColumns(
        {
            "time": window_end.otherwise(attribution.earliest_lead_time()),
            "turn": when(is_creation_period, 1).otherwise(-1),
        }
    )
    candidate_leads = _get_household_leads(call_center).selectExpr(
        "own_code",
        "period",
        "third_criteria AS time",
        "0 AS turn",
        f"struct(criteria, {attribution.LEAD_SORT_KEY_SQL} AS lead) AS offer",
    )
    timeline = with_running_aggregates(
        materialize(
            union_all([window_bounds.dropna(subset="own_code"), candidate_leads])
        ),
        ["own_code", "period"],
        ["time", "turn"],
        before=running_min("offer"),
        after=running_min("offer", backward=True),
    )
    return (
        timeline.filter("turn <> 0")
        .groupBy(*attribution.PROSPECT_SIDE_COLUMNS)
        .agg(expr("min(if(turn = 1, before, after)) AS best"))
        .dropna(subset="best")
        .select(*attribution.PROSPECT_SIDE_COLUMNS, "best.criteria", "best.lead.*")
        .select(*attribution.ATTRIBUTION_COLUMNS)
    )


def lead_match_by_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match prospects to leads that share a phone number but not a contact code.

    Lifecycle events have no phone, so a prospect's phones are the private numbers seen with its
    contact code. A lead matches if it has a different or missing code, has one of these numbers,
    and was first contacted in the 100 days up to the prospect's creation. Pairs are deduplicated,
    keeping the best of criteria 3 (displayed), 4 (first) and 5 (second phone).
    """
    staging = Staging.over(spark, source_dir)
    pairs = match_by_phone(
        staging.state(*attribution.PROSPECT_COLUMNS), staging.call_center
    )
    return _deduplicate_by_best_criterion(pairs)


def lead_match_by_given_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match prospects to leads on the phone numbers provided at prospect creation.

    The numbers come from `prospect_phones` and contact codes need not match, so this also covers
    prospects without a code. Placeholder, switchboard and dealer numbers are excluded.
    The window, criteria and output schema are the same as in `lead_match_by_phone`.
    """
    staging = Staging.over(spark, source_dir)
    prospects = staging.state(*attribution.PROSPECT_COLUMNS)
    given_phones = read_source(spark, source_dir, "prospect_phones")
    return _deduplicate_by_best_criterion(
        match_by_given_phone(prospects, given_phones, staging.call_center)
    )


def lead_attribution_with_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return first-touch attribution by all five criteria, using phones if code and id fail."""
    staging = Staging.over(spark, source_dir)
    state, attributed = staging.state_and_attribution()
    attributed = materialize(attributed)
    unattributed = state.join(attributed, "id_prospect", "anti")
    return attributed.unionByName(attribute_by_phone(unattributed, staging.call_center))
