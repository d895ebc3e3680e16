"""Eligibility rules and reporting dates for the visit snapshot ("foto")."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trim, upper, when

from funnelhouse.functions.columns import all_of
from funnelhouse.functions.text import contains_none, is_null_or_not_in, normalize_text
from funnelhouse.functions.times import nullify_placeholder_time, truncate_to_month
from funnelhouse.operators.joins import effective_dated_lookup
from funnelhouse.operators.sequences import with_running_aggregates, sum_before
from funnelhouse.sources.scratch import materialize

# State columns required by the snapshot.
PROSPECT_COLUMNS = """
    id_opportunity opportunity_number id_prospect id_unique_intender id_easy_code cost_center
    is_tlvanu_flg assigned_user prospect_status closing_reason segment_subtype ds_acd ds_origin
    dh_visit_appointment dh_last_modification dh_end_construction dh_prospect_creation
""".split()

SNAPSHOT_COLUMNS = """
    id_opportunity opportunity_number id_prospect id_unique_intender id_easy_code is_foto dh_foto
    is_foto_online dh_foto_online cost_center assigned_user prospect_status closing_reason ds_acd
    ds_origin dh_visit_appointment dh_last_modification dh_end_construction dh_prospect_creation
""".split()

# ACD filters, by name substring and by code.
REPORTED_ACD_FRAGMENT = "RESTD"
EXCLUDED_ACD_FRAGMENT = "TELEC"
EXCLUDED_ACD_CODES = (
    "66189",
    "66245",
    "61936",
    "66401",
    "66131",
    "66133",
    "66134",
    "66166",
    "66152",
    "66109",
    "66186",
    "66100",
    "66060",
    "63926",
    "66330",
    "48153",
    "OFFLINE TE",
    "OFFLINE AL",
    "OFFLINE SG",
    "OFFLINE PL",
    "MAPFRE OFF",
)

# Excluded origins and owners, by substring and by exact match.
EXCLUDED_ORIGIN_FRAGMENTS = ("CAIXA", "MAPFRE")
EXCLUDED_ORIGIN = "VISITA TMK ANDORRA"
EXCLUDED_OWNER_FRAGMENTS = ("CAIXA", "RAINBO")
EXCLUDED_OWNER = "CENRBE"

# Excluded cost centres, cost centres eligible only for tele-sales, and tele-sales users.
EXCLUDED_CENTERS = ("78", "92", "920", "952", "98")
TELESALES_ONLY_CENTERS = ("892", "895")
TELESALES_USERS = ("TLVANU", "TLVCKO")

# Closing reasons that void a visit, and the reason that indicates an installation.
VOIDING_REASONS = (
    "Error / Equivocacion",
    "Duplicado",
    "Anulada por Gerente",
    "Anulada por Telemarketing",
)
INSTALLED_REASON = "Instalada"

# Communities (residents' associations) are eligible only once installed.
COMMUNITY_FRAGMENT = "COMUNIDAD"


def _is_installed() -> Column:
    return expr("prospect_status = 'INSTALLED'")


def _is_community() -> Column:
    return expr("upper(coalesce(segment_subtype, ''))").contains(COMMUNITY_FRAGMENT)


def _installed_in_later_month() -> Column:
    return _is_installed() & (
        truncate_to_month("dh_last_modification")
        > truncate_to_month("dh_prospect_creation")
    )


def build_eligibility_rules() -> dict[str, Column]:
    """Return the row-level eligibility predicates, keyed by rule name.

    A null result fails the rule, so a null origin or owner is never eligible, and a null cost
    centre is eligible only for tele-sales.
    """
    origin = upper("ds_origin")
    owner = upper("assigned_user")
    is_telesales = expr("is_tlvanu_flg = 1") | owner.isin(*TELESALES_USERS)
    is_unrestricted_center = ~col("cost_center").isin(*TELESALES_ONLY_CENTERS)
    is_won = _is_installed() | (col("closing_reason") == INSTALLED_REASON)
    return {
        "origin": contains_none(origin, EXCLUDED_ORIGIN_FRAGMENTS)
        & (origin != EXCLUDED_ORIGIN),
        "owner": contains_none(owner, EXCLUDED_OWNER_FRAGMENTS)
        & (owner != EXCLUDED_OWNER),
        "cost_center": is_null_or_not_in("cost_center", EXCLUDED_CENTERS)
        & (is_unrestricted_center | is_telesales),
        "premises": is_won | ~_is_community(),
        "closure": is_won | is_null_or_not_in("closing_reason", VOIDING_REASONS),
    }


def filter_by_reported_acd(
    prospects: DataFrame, acds: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep prospects created under a reported ACD, or exclude them if `how` is 'anti'."""
    reported_acds = acds.withColumn("name", normalize_text("name")).filter(
        col("name").contains(REPORTED_ACD_FRAGMENT)
        & contains_none("name", [EXCLUDED_ACD_FRAGMENT])
        & is_null_or_not_in("acd_code", EXCLUDED_ACD_CODES)
    )
    matches_acd = expr("ds_acd = acd.name")
    return effective_dated_lookup(
        prospects, reported_acds, "acd", matches_acd, "dh_prospect_creation", how
    )


def filter_reportable_prospects(prospects: DataFrame, acds: DataFrame) -> DataFrame:
    """Keep prospects eligible for visit reporting. Multiple ACD matches do not duplicate rows."""
    return filter_by_reported_acd(
        prospects.filter(all_of(build_eligibility_rules().values())), acds
    )


def build_snapshot_rows(reportable_prospects: DataFrame) -> DataFrame:
    """Add snapshot flags and reporting dates to reportable prospects.

    The reporting date is the construction end date, falling back to the appointment and then the
    creation date. A community installed after its creation month uses its last modification date
    instead. Online reporting always uses the creation date.
    """
    reporting_date = coalesce(
        when(
            _is_community() & _installed_in_later_month(), col("dh_last_modification")
        ),
        nullify_placeholder_time("dh_end_construction"),
        nullify_placeholder_time("dh_visit_appointment"),
        "dh_prospect_creation",
    )
    return reportable_prospects.withColumns(
        {
            "is_foto": lit("S"),
            "dh_foto": reporting_date,
            "is_foto_online": lit("S"),
            "dh_foto_online": col("dh_prospect_creation"),
            **{name: trim(name) for name in ("assigned_user", "ds_acd", "ds_origin")},
        }
    ).selectExpr(*SNAPSHOT_COLUMNS)


def rank_repeat_visits(snapshot: DataFrame) -> DataFrame:
    """Rank each person's prospects as `num_row_id`; repeats are reportable only when installed.

    A repeat installed after its creation month is reported on its last modification date.
    Prospects with a null `id_unique_intender` are never treated as repeats.
    """
    materialized = materialize(snapshot)
    known_persons = with_running_aggregates(
        materialized.filter("id_unique_intender IS NOT NULL"),
        ["id_unique_intender"],
        ["dh_prospect_creation", "id_prospect"],
        earlier=sum_before(lit(1)),
    )
    unknown_persons = materialized.filter("id_unique_intender IS NULL").withColumn(
        "earlier", lit(0)
    )

    is_repeat = col("earlier") > 0
    snapshot_flag = when(is_repeat & ~_is_installed(), "N").otherwise("S")
    date_override = when(
        is_repeat & _installed_in_later_month(), col("dh_last_modification")
    )
    return (
        known_persons.unionByName(unknown_persons)
        .withColumns(
            {
                "num_row_id": (col("earlier") + 1).cast("int"),
                "is_foto": snapshot_flag,
                "dh_foto": coalesce(date_override, "dh_foto"),
                "is_foto_online": snapshot_flag,
                "dh_foto_online": coalesce(date_override, "dh_foto_online"),
            }
        )
        .drop("earlier")
    )
