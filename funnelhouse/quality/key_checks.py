"""Not-null and uniqueness checks for sources and models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.checks import NOT_NULL, UNIQUE, Check, run_checks
from funnelhouse.operators.merging import union_all
from funnelhouse.sources.readers import read_source
from funnelhouse.sources.schemas import FEEDS


def _feed_check(feed: str, column: str, test: str) -> Check:
    return Check(feed, column, test, where=f"feed = '{feed}'")


SOURCE_CHECKS = {
    "opportunity_events": [
        *(_feed_check(feed, "opportunity_number", NOT_NULL) for feed in FEEDS),
        _feed_check("created", "opportunity_number", UNIQUE),
        _feed_check("booked", "number_integration_id", NOT_NULL),
        _feed_check("assigned", "number_integration_id", NOT_NULL),
        _feed_check("offer_sent", "number_integration_id", NOT_NULL),
        _feed_check("installed", "installation_code", NOT_NULL),
    ],
    "staff_users": [
        Check("staff_users", "matricula", NOT_NULL),
        Check("staff_users", "matricula", UNIQUE),
        Check("staff_users", "usr_matricula_responsable", NOT_NULL),
    ],
}

# Both staging models are projections of the prospect state.
STATE_CHECKS = [
    Check("prospect_cost_center", "id_prospect", NOT_NULL),
    Check("prospect_cost_center", "id_prospect", UNIQUE),
    Check("prospect_current_state", "id_prospect", NOT_NULL),
    Check("prospect_current_state", "id_prospect", UNIQUE),
    Check("prospect_current_state", "opportunity_number", NOT_NULL),
    Check("prospect_current_state", "opportunity_number", UNIQUE),
]

REQUIRED_FACT_COLUMNS = ("opportunity_number", "id_prospect")


def source_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run key checks on the raw sources, without parsing or trimming values."""
    results = (
        run_checks(read_source(spark, source_dir, name), checks)
        for name, checks in SOURCE_CHECKS.items()
    )
    return union_all(results).withColumnRenamed("subject", "source")


def check_models(state: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Run key checks on the stored prospect state and the given fact tables."""
    results = [run_checks(state, STATE_CHECKS)]
    for name, df in facts.items():
        results.append(
            run_checks(df, [Check(name, c, NOT_NULL) for c in REQUIRED_FACT_COLUMNS])
        )
    return union_all(results).withColumnRenamed("subject", "model")
