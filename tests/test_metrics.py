"""Test evaluation metrics on hand-computed cases."""

import math

from tablewright.operators import metrics
from tablewright.plans import model_evaluation
from tests.comparison import assert_rows_equal, same
from tests.tables import NAN, write_table

SCORES_SCHEMA = "y_true int, y_proba double"


def test_auc_gives_half_credit_for_tied_scores(table):
    scored_df = table(SCORES_SCHEMA, (1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1))
    confusion_counts = (2, 1, 0, 1)
    threshold_metrics = (3 / 4, 2 / 3, 1, 4 / 5)
    auc_metrics = (3.5 / 4, 1 / 2 + (1 + 2 / 3) / 4, (1 + 2 / 3) / 2)
    assert_rows_equal(
        metrics.binary_metrics(scored_df),
        [(*confusion_counts, *threshold_metrics, *auc_metrics)],
    )


def test_single_class_returns_null_auc_without_division_by_zero(table):
    report = metrics.binary_metrics(table(SCORES_SCHEMA, (0, 0.1)))
    assert_rows_equal(report, [(0, 0, 0, 1, 1, 0, 0, 0, None, None, None)])


def test_sweep_thresholds_are_inclusive_and_ties_select_the_first(spark, tmp_path):
    outputs = [
        (1, "m", 1, model_evaluation.SWEEP_THRESHOLDS[2]),
        (2, "m", 0, 0.05),
        (3, "m", 1, 0),
    ]
    sweep_df = model_evaluation.sweep_thresholds(
        spark, write_table(tmp_path, "model_outputs", outputs)
    )
    expected = [(0, 1, 1, 1, False), (1, 1, 0, 1, True), (2, 1, 0, 1, False)]
    expected += [(step, 0, 0, 2, False) for step in range(3, 50)]
    assert_rows_equal(sweep_df.select("step", "tp", "fp", "fn", "is_best"), expected)


def test_multiclass_report_handles_large_logits_and_absent_classes(spark, tmp_path):
    samples = [(0, [1e4, 1e4]), (1, [1e4, 0]), (1, [NAN, 0]), (10, [0, 0])]
    outputs = [
        {"model_name": "m", "y_true": y, "logits": logits + [0] * 8}
        for y, logits in samples
    ]
    data_dir = write_table(tmp_path, "model_outputs", outputs)
    class_rows = sorted(
        model_evaluation.build_multiclass_report(spark, data_dir).collect()
    )
    assert [row.confusion for row in class_rows] == [[1] + [0] * 9] * 2 + [[0] * 10] * 8
    absent_class = class_rows[-1]
    assert (
        absent_class.precision,
        absent_class.recall,
        absent_class.f1,
        absent_class.support,
    ) == (0, 0, 0, 0)
    overall_metrics = [absent_class.accuracy, absent_class.macro_f1, absent_class.loss]
    assert same(overall_metrics, [1 / 2, 2 / 30, (math.log(2) + 1e4) / 2])


def test_regression_metrics(table):
    df = table(
        "k string, y_true double, predicted double",
        ("a", 0, 1),
        ("a", 4, 3),
        ("b", 2, 2),
    )
    expected = [("a", 2, 1, 1, 1, 3 / 4, 25), ("b", 1, 0, 0, 0, None, 0)]
    assert_rows_equal(metrics.regression_metrics(df, ["k"]), expected)
