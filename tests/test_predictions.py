"""Tests that predictions outperform simple baselines on held-out data."""

import numpy as np
import pytest

from funnelhouse.predictions import scores
from funnelhouse.predictions.forecast import contact_volume_forecast
from funnelhouse.predictions.learning import FitConfig, NotConvergedError
from funnelhouse.specifications import specification
from tests.builders import (
    CAMPAIGN_LISTS,
    acd,
    make_inbound_call,
    make_contact_profile,
    make_event,
)
from tests.comparison import connect, collect_tuples

SPLIT_DATE = "2024-07-01"


def query_specification(source_dir, name):
    with connect(source_dir) as connection:
        return connection.sql(specification(name)).df()


def area_under_roc(labels, predicted_scores):
    positives = labels.sum()
    rank_sum = predicted_scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_forecast_outperforms_recent_daily_mean(spark, large_dir):
    contacts = query_specification(large_dir, "contacts_unified")
    entry_times = contacts.dh_campaign_entry
    recent_contacts = contacts[
        entry_times.between("2024-09-03", "2024-10-01", inclusive="left")
    ]

    result = contact_volume_forecast(spark, large_dir).toPandas()
    baseline = result.source_table.map(recent_contacts.source_table.value_counts() / 28)

    assert len(result) == 112
    assert (
        result.actual.sum()
        == entry_times.between("2024-10-01", "2024-10-29", "left").sum()
    )
    absolute_error = (result.forecast - result.actual).abs().sum()
    assert absolute_error <= 0.85 * (baseline - result.actual).abs().sum()


def test_forecast_excludes_horizon_from_training_data(spark, sources):
    source_dir = sources(
        inbound_calls=[
            make_inbound_call(1, "2024-10-01", 1),
            make_inbound_call(2, "2024-10-09", 1),
        ]
    )
    result = contact_volume_forecast(spark, source_dir).toPandas()
    assert (len(result), result.actual.sum(), set(result.forecast)) == (112, 2, {0.0})


def test_forecast_trains_on_full_history(spark, sources):
    recent_calls = [
        make_inbound_call(1, f"2024-09-{day:02d}", 1) for day in range(3, 31)
    ]
    old_monday_calls = [make_inbound_call(1, "2021-01-04", 1)] * 35
    for calls, expected_monday, expected_other in (
        (recent_calls, 1, 1),
        (recent_calls + old_monday_calls, 4, 0.5),
    ):
        result = contact_volume_forecast(spark, sources(inbound_calls=calls))
        daily_df = result.where("source_table = 'I'").selectExpr(
            "weekday(day) = 0", "forecast"
        )
        assert set(collect_tuples(daily_df)) == {
            (True, expected_monday),
            (False, expected_other),
        }


def test_unconverged_fit_raises_without_saving_model(spark, small_dir, tmp_path):
    fit_config = FitConfig(hash_buckets=256, max_iterations=2)
    with pytest.raises(NotConvergedError):
        scores.install_propensity(
            spark, small_dir, model_dir=f"{tmp_path}/model", fitting=fit_config
        )
    assert not (tmp_path / "model").exists()


def test_scores_do_not_depend_on_outcomes_of_scored_prospects(spark, sources):
    events = [
        make_event("created", 1, "2024-01-01", ownership_channel="Shop"),
        make_event("installed", 1, "2024-01-05"),
        make_event("created", 2, "2024-01-01", ownership_channel="Web"),
        make_event("created", 3, "2024-08-01", ownership_channel="never seen before"),
    ]
    outcomes = ([], [make_event("installed", 3, "2024-08-02")])
    [negative_row], [positive_row] = (
        collect_tuples(
            scores.install_propensity(
                spark, sources(opportunity_events=events + outcome)
            )
        )
        for outcome in outcomes
    )
    assert (negative_row[:2], positive_row[:2]) == ((3, 0), (3, 1))
    assert negative_row[2] == pytest.approx(positive_row[2]) and 0 < positive_row[2] < 1


@pytest.mark.parametrize(
    "learnt_from", [[], ["2024-01-10"]], ids=["nothing", "one prospect"]
)
def test_predictions_handle_empty_or_single_row_training_set(
    spark, sources, learnt_from
):
    routing = {"acd_description": "RESTD 1", "integrations": make_contact_profile(7)}
    events = [
        make_event(feed, prospect_id, time, installation_date=time, **routing)
        for prospect_id, time in enumerate(["2024-08-01", *learnt_from])
        for feed in ("created", "installed")
    ]
    source_dir = sources(
        opportunity_events=events,
        inbound_calls=[make_inbound_call(7, "2024-01-09", 1)],
        acd_master=[acd(1, "tv")],
        campaign_lists=CAMPAIGN_LISTS,
    )
    [(_, _, probability)] = collect_tuples(scores.install_propensity(spark, source_dir))
    [(_, _, channel, _)] = collect_tuples(
        scores.missing_channel_estimate(spark, source_dir)
    )

    assert (probability, channel) == ((1.0, "TV") if learnt_from else (0.5, None))
    assert collect_tuples(scores.days_to_install_estimate(spark, source_dir)) == [
        (0, 0.0, 0.0)
    ]
