"""Tests for running queries, views and streams through the CLI."""

from pathlib import Path

from funnelhouse.catalog import QUERIES
from funnelhouse.cli import main
from funnelhouse.streaming.prospects import STATUS_TABLE, get_prospect_table
from tests.builders import deliver, make_event
from tests.comparison import collect_tuples


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


def test_query_writes_output_and_sql_describes_view(spark, small_dir, tmp_path, capsys):
    options = [
        "--sources",
        small_dir,
        "--set",
        "as_of=2030-01-01",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["query", "source_freshness", *options])
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/out").select("status"))
        == [("warn",)] * 20
    )
    main(["sql", "DESCRIBE prospect_cost_center", "--sources", small_dir])
    assert "is_due_to_opp_flg" in capsys.readouterr().out


def test_ingest_and_repair_report_row_counts(spark, sources, tmp_path, capsys):
    source_dir = sources(opportunity_events=[make_event("created", 1, "2024-01-01")])
    options = ["--sources", source_dir, "--warehouse", str(tmp_path)]
    main(["ingest", *options])
    main(["repair", "visit_criteria_fact", *options])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|created|1|0|0|0|" in output
    assert "|visit_criteria_fact|OK|1|" in output


def test_stream_stops_after_processing_available_data(spark, tmp_path):
    deliver(tmp_path, "opportunity_events", [make_event("booked", 1, None)])
    main(
        [
            "stream",
            "track-status",
            "--sources",
            str(tmp_path),
            "--warehouse",
            f"{tmp_path}/out",
        ]
    )
    table = get_prospect_table(spark, f"{tmp_path}/out/track_status", STATUS_TABLE)
    assert collect_tuples(table.read()) == [(1, "BOOKED", None, None)]
