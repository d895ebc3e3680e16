"""Tests for load auditing, idempotency and failure recovery."""

import pytest

from funnelhouse.cli import main
from funnelhouse.models import state
from funnelhouse.models.staging import Staging
from funnelhouse.plans.facts import Fact
from funnelhouse.plans.ingestion import events_ingest, ingest_report
from funnelhouse.plans.nightly import CHECK_TABLES, model_tests
from funnelhouse.plans.replays import load_failure_audit, visit_fact_full_load
from tests.builders import deliver, make_event
from tests.comparison import collect_tuples

STATUS_FACT = Fact(
    "statuses", ("id_prospect", "prospect_status", "dh_last_modification")
)


@pytest.fixture
def staged(spark, sources):
    return lambda events: Staging.over(spark, sources(opportunity_events=events))


def collect_control_rows(control_table):
    return {row.table_name: row for row in control_table.read().collect()}


def collect_statuses(warehouse, table_name=STATUS_FACT.name):
    return dict(
        collect_tuples(
            warehouse.table(table_name).read().select("id_prospect", "prospect_status")
        )
    )


@pytest.mark.parametrize(
    "columns", [("id_prospect",), (*STATUS_FACT.columns, "misspelt")]
)
def test_fact_definition_rejects_missing_or_unknown_columns(columns):
    with pytest.raises(ValueError, match="columns"):
        Fact("unusable", columns)


def test_join_fan_out_fails_model_uniqueness_checks(spark, sources, monkeypatch):
    def duplicate_last_updates(updates, last_updates=state.last_updates):
        return last_updates(updates).union(last_updates(updates))

    monkeypatch.setattr(state, "last_updates", duplicate_last_updates)
    source_dir = sources(
        opportunity_events=[
            make_event("created", 1, None),
            make_event("updated", 1, None),
        ]
    )
    results = collect_tuples(model_tests(spark, source_dir))
    assert len(results) == 10
    assert {row[:4] for row in results if not row[4]} == {
        ("prospect_cost_center", "id_prospect", "unique", 1),
        ("prospect_current_state", "id_prospect", "unique", 1),
        ("prospect_current_state", "opportunity_number", "unique", 1),
    }


def test_initial_load_writes_fact_with_three_audit_columns(spark, sources):
    fact_df = visit_fact_full_load(
        spark, sources(opportunity_events=[make_event("created", 1, None)])
    )
    audit_columns = ["int_cre_ts", "int_tec_chg_from_ts", "int_cre_usr"]
    assert spark.read.parquet(*fact_df.inputFiles()).columns == [
        *fact_df.columns,
        *audit_columns,
    ]


def test_merges_with_duplicate_keys_are_rejected_and_audited(spark, sources):
    source_dir = sources(
        opportunity_events=[
            make_event("created", n, None, opportunity_number="OP") for n in (1, 2, 3)
        ],
        prospect_campaigns=[{"id_prospecto": key} for key in (1, None, None)],
    )
    audit_rows = {
        name: rest
        for name, *rest in collect_tuples(load_failure_audit(spark, source_dir))
    }
    assert (
        audit_rows["cost_centers"]
        == audit_rows["listed_campaigns"]
        == ["OK", 3, 0, 3, None]
    )
    assert audit_rows["opportunities"][:4] == ["KO", None, 1, 0]
    assert "'opportunity_number'" in audit_rows["opportunities"][4]


def test_ingestion_partitions_by_feed_and_counts_invalid_values(
    spark, sources, tmp_path
):
    # The truncated JSON document is synthetic test data.
    malformed_event = make_event(
        "created", "N/D", None, ownership='{"costCen', loaded="0"
    )
    events = [
        malformed_event,
        malformed_event,
        make_event("closed", None, None),
        make_event("", 1, None),
    ]
    ingested_df = events_ingest(
        spark, sources(opportunity_events=events), str(tmp_path)
    )
    assert sorted(collect_tuples(ingested_df.select("feed"))) == [
        ("",),
        ("closed",),
        ("created",),
    ]
    assert list(tmp_path.glob("typed_events/data/*/feed=created"))
    report = sorted(collect_tuples(ingest_report(spark, str(tmp_path)).read()))
    assert report[1:] == [("closed", 1, 0, 0, 0), ("created", 1, 1, 1, 1)]
