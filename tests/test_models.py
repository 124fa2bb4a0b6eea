"""Test exact model fits against NumPy and evaluate other models on held-out data.

Each boosted tree triggers a Spark job, so these tests use small ensembles. The same quality
thresholds apply to the full-size configurations.
"""

import hashlib
import inspect

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablewright.operators.training import assemble_features
from tablewright.plans import (
    credit_risk,
    customers,
    image_analysis,
    price_series,
    review_texts,
)
from tests.comparison import (
    assert_rows_equal,
    connect_duckdb,
    read_records,
    read_report,
)
from tests.tables import INF, write_table

SMALL_BOOSTING_SETTINGS = credit_risk.RISK_MODEL_PARAMS._replace(
    trees=8, max_depth=3, learning_rate=0.2
)


def compute_pairwise_auc(predictions) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        predictions.y_proba[predictions.y_true == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_missing_values_are_imputed_from_train_split_only(table):
    train = [(1, "train", 1, None), (2, "train", 2, None), (3, "train", None, INF)]
    df = table(
        "id int, split string, a int, b double", *train, (4, "test", 90, 7), (5, "test")
    )
    vectors = assemble_features(df, "id", ["a", "b"]).select(
        "id", vector_to_array("features")
    )
    assert_rows_equal(
        vectors, enumerate([[1, 0], [2, 0], [1.5, 0], [90, 7], [1.5, 0]], 1)
    )


def load_linear_splits(data_dir: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    columns = "application_id, income, credit_score, years_emp, loan_amount"
    rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM credit_applications")
        .fetchall()
    )
    matrix = np.array(rows, float)
    matrix = matrix[np.isfinite(matrix).all(axis=1)]
    digests = [
        hashlib.md5(f"42:{row_id:.0f}".encode()).hexdigest() for row_id in matrix[:, 0]
    ]
    is_test = np.array([int(digest[:8], 16) % 5 == 0 for digest in digests])
    splits = {"train": matrix[~is_test], "test": matrix[is_test]}
    return {name: (split[:, 1:4], split[:, 4]) for name, split in splits.items()}


def test_price_forecast_mse_is_within_tolerance_of_naive_baseline(
    spark, medium_data, odd_data, tmp_path
):
    windows = price_series.build_lookback_windows(spark, medium_data).where(
        F.col("split") == "test"
    )
    forecasts = price_series.forecast_prices(spark, medium_data, tmp_path)
    rows = forecasts.join(
        windows.select("quote_id", "series_std"), "quote_id", "full"
    ).toPandas()
    model_mse, naive_mse = (
        (((rows[forecast_col] - rows.actual) / rows.series_std) ** 2).mean(skipna=False)
        for forecast_col in ("predicted", "previous")
    )
    assert model_mse <= 1.05 * naive_mse
    reported_mse = {
        row["split"]: row["standardised_mse"]
        for row in read_records(tmp_path / "metrics")
    }
    assert reported_mse["test"] == pytest.approx(model_mse) and "train" in reported_mse
    assert np.isfinite(
        price_series.forecast_prices(spark, odd_data).toPandas().predicted
    ).all()


def test_sentiment_model(spark, table, medium_data, tmp_path):
    rows = review_texts.run_sentiment_classifier(
        spark, medium_data, tmp_path
    ).toPandas()
    test = rows[(rows.split == "test") & rows.label.notna()]
    accuracy = ((test.pred_label == "positive") == (test.label == 1)).mean()
    assert rows.review_id.is_unique and rows.p_positive.between(0, 1).all()
    assert accuracy >= 0.75
    assert read_records(tmp_path / "test_metrics")[0]["accuracy"] == pytest.approx(
        accuracy
    )
    assert len(read_records(tmp_path / "wrong_samples")) == 5

    unseen_df = table("review_id int, text string", (1, None), (2, ""), (3, "😀 qqqqq"))
    scored = review_texts.predict_sentiment(unseen_df, f"{tmp_path}/model").collect()
    assert len(scored) == 3 and len({row.p_positive for row in scored}) == 1
    with pytest.raises(FileNotFoundError, match="Train the model first"):
        review_texts.predict_sentiment(unseen_df, f"{tmp_path}/elsewhere")


def test_image_model(spark, medium_data, tmp_path):
    rows = image_analysis.label_classifier(spark, medium_data, tmp_path).toPandas()
    test = rows[rows.split == "test"]
    n_labelled = rows.label.between(0, 9).sum()
    assert len(test) == (rows.split == "val").sum() == n_labelled // 10
    assert (rows.split == "unlabelled").sum() == len(rows) - n_labelled
    assert rows.confidence.between(0.1, 1).all()
    accuracy = (test.pred_label == test.label).mean()
    assert read_records(tmp_path / "test_metrics")[0]["accuracy"] == accuracy
    assert accuracy >= 0.5


def test_purchase_model(spark, table, medium_data, tmp_path):
    rows = customers.train_purchase_model(spark, medium_data, tmp_path).toPandas()
    assert (rows.y_pred == (rows.y_proba > 0.5)).all()
    assert compute_pairwise_auc(rows[rows.split == "test"]) >= 0.68

    unseen_city_df = table(
        "age double, income double, city string, vip string", (30, 1, "unseen", None)
    )
    encoded = (
        PipelineModel.load(f"{tmp_path}/model/pipeline")
        .transform(unseen_city_df)
        .first()
    )
    assert not encoded.city_indicators.numNonzeros()


@pytest.mark.parametrize(
    ("job", "row_id", "score"),
    [
        (customers.train_purchase_model, "customer_id", "y_proba"),
        (review_texts.run_sentiment_classifier, "review_id", "p_positive"),
        (image_analysis.label_classifier, "pair_id", "confidence"),
    ],
)
def test_edge_case_rows_get_valid_probabilities(
    spark, odd_data, job, row_id, score, large
):
    rows = job(spark, odd_data).toPandas()
    assert len(rows) and rows[row_id].is_unique and rows[score].between(0, 1).all()


def test_risk_model_end_to_end(spark, medium_data, tmp_path):
    rows = credit_risk.train_model(
        spark, medium_data, tmp_path, SMALL_BOOSTING_SETTINGS
    ).toPandas()
    auc = compute_pairwise_auc(rows[rows.split == "test"])
    assert auc >= 0.75 and read_report(tmp_path, "metrics")["auc"] == pytest.approx(auc)
    features = read_report(tmp_path / "model", "settings")["features"]
    assert "region_North" in features
    assert len(features) == len(
        credit_risk.load_model(spark, f"{tmp_path}/model").trees.inputs
    )

    scores = credit_risk.score_with_saved_model(spark, medium_data, tmp_path).toPandas()
    accepted_df = credit_risk.request_validation(spark, medium_data).where(
        F.col("accepted")
    )
    assert len(scores) == accepted_df.count()
    assert scores.score.corr(scores.payment_stress) > 0.3
    assert scores.score[scores.label == "low_risk"].max() <= 0.5
    assert scores.score[scores.label == "high_risk"].min() >= 0.5


def test_requests_are_scored_by_a_freshly_trained_model(spark, small_data):
    scores = credit_risk.score_requests(
        spark, small_data, settings=SMALL_BOOSTING_SETTINGS
    ).toPandas()
    assert (
        len(scores) and scores.request_id.is_unique and scores.score.between(0, 1).all()
    )


def write_sample_applications(spark, data_dir: str, output_dir, **overrides) -> str:
    rows = spark.read.parquet(f"{data_dir}/credit_applications.parquet").head(120)
    return write_table(
        output_dir, "credit_applications", [row.asDict() | overrides for row in rows]
    )
