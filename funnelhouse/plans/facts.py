"""Fact table definitions and watermark filtering for incremental loads."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelhouse.functions.times import timestamp_ntz_literal
from funnelhouse.models.consolidation import CONSOLIDATED_COLUMNS
from funnelhouse.models.state import CURRENT_STATE_COLUMNS

FACT_KEY = "id_prospect"
CHANGE_TIME_COLUMN = "dh_last_modification"

# Default watermark for a table with no change timestamps.
INITIAL_WATERMARK = datetime(1900, 1, 1)


@dataclass(frozen=True)
class Fact:
    """A fact table: a projection of the consolidated record, with one row per prospect.

    A load selects the prospects that changed strictly after the table's watermark. A late-arriving
    event with a timestamp before the watermark is missed unless it falls within `lookback`.
    """

    name: str
    columns: tuple[str, ...]
    lookback: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if unknown_columns := set(self.columns) - set(CONSOLIDATED_COLUMNS):
            raise ValueError(
                f"fact '{self.name}' has unknown columns: {sorted(unknown_columns)}"
            )
        if not {FACT_KEY, CHANGE_TIME_COLUMN} <= set(self.columns):
            raise ValueError(
                f"fact '{self.name}' needs the columns {FACT_KEY} and {CHANGE_TIME_COLUMN}"
            )


_SNAPSHOT_COLUMNS = """
    is_foto_criteria dh_foto_criteria is_foto_criteria_online dh_foto_criteria_online
    prospect_status_closing_hist abreviation_his
""".split()

_MARKETING_COLUMNS = """
    source_cdm channel_cdm source_esp source_subcategory company_name ds_campaign_type
    campaign_name campaign_creation ds_business_model
""".split()

_CRITERIA_COLUMNS = """
    id_opportunity opportunity_number id_prospect id_unique_intender id_easy_code prospect_status
    dh_prospect_creation dh_last_modification cost_center dh_visit_appointment dh_end_construction
    dh_installation grupo_ln dh_status dh_closing source_cdm channel_cdm source_esp
    source_subcategory
""".split()

VISIT_FACT = Fact(
    "visit_fact", (*CURRENT_STATE_COLUMNS, *_MARKETING_COLUMNS, *_SNAPSHOT_COLUMNS)
)
VISIT_CRITERIA_FACT = Fact(
    "visit_criteria_fact", (*_CRITERIA_COLUMNS, *_SNAPSHOT_COLUMNS)
)
FACTS = (VISIT_FACT, VISIT_CRITERIA_FACT)

# State columns only, so this fact depends only on the events.
STATE_FACT = Fact("prospect_state", tuple(CURRENT_STATE_COLUMNS))


def get_fact_columns(facts: Iterable[Fact]) -> list[str]:
    """Return the distinct columns across `facts`, preserving order."""
    return list(dict.fromkeys(column for fact in facts for column in fact.columns))


def compute_watermark(df: DataFrame) -> datetime:
    """Return the latest change timestamp, or `INITIAL_WATERMARK` if there is none."""
    return df.agg(F.max(CHANGE_TIME_COLUMN)).first()[0] or INITIAL_WATERMARK


def filter_changed_after(df: DataFrame, lower_bound: datetime | None) -> DataFrame:
    """Keep rows changed strictly after `lower_bound`. If None, keep all, even null timestamps."""
    return (
        df
        if lower_bound is None
        else df.filter(col(CHANGE_TIME_COLUMN) > timestamp_ntz_literal(lower_bound))
    )


def with_load_metadata(
    df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add audit columns for the load timestamp and user, along with any `extra_columns`."""
    return df.withColumns(dict(extra_columns or {})).selectExpr(
        "*",
        "current_timestamp() AS int_cre_ts",
        "current_timestamp() AS int_tec_chg_from_ts",
        "current_user() AS int_cre_usr",
    )
