"""Tests for classifying closing reasons by theme. The reasons in this module are synthetic."""

from pyspark.ml import PipelineModel

from funnelhouse.predictions.themes import (
    predict_themes,
    closing_reason_themes,
    fit_themes,
)
from funnelhouse.sources.readers import read_source
from tests.builders import make_event, make_dataframe
from tests.comparison import collect_by_key, collect_tuples

_LABELS = {
    "Le parece demasiado caro": "PRICE",
    "Móvil siempre apagado": "UNREACHABLE",
    "Los albañiles no han acabado": " construction ",
}
LABELLED_REASONS = [
    (*label, f"2024-01-{day:02}") for label in _LABELS.items() for day in range(1, 21)
]


def make_closed_events(*reasons):
    return [make_event("closed", 1, None, change_reason=reason) for reason in reasons]


def test_classifier_is_accurate_on_time_based_holdout(spark, medium_dir):
    labelled_df = read_source(spark, medium_dir, "closing_reason_reviews")
    model = fit_themes(labelled_df.filter("reviewed_at < '2024-07-01'"))
    holdout_df = labelled_df.filter("reviewed_at >= '2024-07-01' AND theme IS NOT NULL")
    predictions_df = predict_themes(
        holdout_df.withColumnRenamed("theme", "chosen"), model
    )
    is_correct = [
        theme == label
        for theme, label in collect_tuples(predictions_df.select("theme", "chosen"))
    ]
    assert len(is_correct) > 1000 and sum(is_correct) > 0.9 * len(is_correct)


def test_classifier_tolerates_typos_long_text_and_label_noise(spark, sources, tmp_path):
    expected = {
        "DEMASAIDO CARO!!": ("PRICE", 1),
        "Móvil siempre apagado": ("UNREACHABLE", 1),
        "Otros: "
        + "nota " * 20_000
        + "los albaniles no han acabdo": ("CONSTRUCTION", 1),
        "¿?": (None, 1),
    }
    mislabelled_reviews = [("Móvil siempre apagado", "PRICE", "2024-02-01")] * 50
    source_dir = sources(
        opportunity_events=make_closed_events(*expected, None, " ") * 2,
        closing_reason_reviews=[
            *LABELLED_REASONS,
            *mislabelled_reviews,
            (None, "OTHER"),
            ("Caro", None),
        ],
    )
    result = closing_reason_themes(spark, source_dir, model_dir=str(tmp_path / "model"))
    assert result.columns == ["change_reason", "closures", "theme", "confidence"]
    assert collect_by_key(result, "change_reason", "theme", "closures") == expected

    unseen_df = make_dataframe(
        spark, "change_reason string, prediction int", [("apagados", 1), (None, 2)]
    )
    predictions_df = predict_themes(
        unseen_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert collect_by_key(predictions_df, "prediction", "theme") == {
        1: "UNREACHABLE",
        2: None,
    }


def test_reasons_are_counted_with_null_theme_when_no_labels_exist(spark, sources):
    result = closing_reason_themes(
        spark, sources(opportunity_events=make_closed_events("Caro", "Caro"))
    )
    assert collect_tuples(result) == [("Caro", 2, None, None)]


def test_single_class_model_assigns_its_theme_to_every_reason(spark, sources):
    source_dir = sources(
        opportunity_events=make_closed_events("Otro"),
        closing_reason_reviews=LABELLED_REASONS[:3],
    )
    assert collect_tuples(closing_reason_themes(spark, source_dir)) == [
        ("Otro", 1, "PRICE", 1.0)
    ]
