"""Feature engineering on customer profiles, and a purchase propensity model."""

from datetime import date

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.statistics import sample_std
from tablewright.operators.metrics import DEFAULT_THRESHOLD
from tablewright.operators.ordered import with_ordered_windows, position
from tablewright.operators.parallelism import salt_hot_keys, stage_if_large
from tablewright.operators.quantiles import column_medians, column_quantiles
from tablewright.operators.training import SEED, checkpoint_for_training, random_split
from tablewright.sources.folders import resolve_output_dir
from tablewright.sources.schemas import NON_FINITE_VALUES, SHOP_CUSTOMERS

EDUCATION_RANKS = {"High School": 0, "Bachelor": 1, "Master": 2, "PhD": 3}
REFERENCE_DATE = date(2024, 1, 1)
NUM_FOLDS = 5


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-customer bins, categorical encodings and interaction terms; report null counts."""
    output_dir = resolve_output_dir(spark, output_dir, "features", "feature_summary")
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    customers = customers.replace(NON_FINITE_VALUES, None, ["income", "score"])

    age = F.col("age")
    income = F.col("income")
    score = F.col("score")
    age_group = (
        F.when(age <= 0, None)
        .when(age <= 25, "Youth")
        .when(age <= 35, "Young Adult")
        .when(age <= 50, "Middle Age")
        .when(age <= 100, "Senior")
    )
    credit_tier = (
        F.when(score <= 299, None)
        .when(score <= 579, "Poor")
        .when(score <= 669, "Fair")
        .when(score <= 739, "Good")
        .when(score <= 799, "Very Good")
        .when(score <= 851, "Exceptional")
    )
    # Use quantile boundaries rather than `ntile` so that equal incomes get the same quartile.
    q1, median, q3 = column_quantiles(customers, ["income"], [0.25, 0.5, 0.75])[
        "income"
    ]
    income_quartile = (
        F.when(income <= q1, "Q1_Low")
        .when(income <= median, "Q2")
        .when(income <= q3, "Q3")
        .when(income > q3, "Q4_High")
    )
    ranks = F.map_from_arrays(
        F.lit(list(EDUCATION_RANKS)), F.lit(list(EDUCATION_RANKS.values()))
    )
    education_rank = F.try_element_at(ranks, "education")

    cities = stage_if_large(
        customers.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.min("customer_id").alias("first_seen"),
            F.avg("purchased").alias("city_target_enc"),
        )
    )
    cities = with_ordered_windows(
        cities, keys=[], order=["first_seen"], city_label=position()
    )

    customers, cities = salt_hot_keys(customers, cities, ["city"])
    features = customers.join(cities, ["city", "salt"], "left").select(
        "customer_id",
        age_group.alias("age_group"),
        credit_tier.alias("credit_tier"),
        income_quartile.alias("income_quartile"),
        F.when(income > q3, 1).otherwise(0).alias("high_income_flag"),
        F.col("city_label").cast("int"),
        "city_target_enc",
        education_rank.alias("edu_ordinal"),
        F.try_divide(income, age).alias("income_per_age"),
        F.try_divide(1000 * score, income).alias("score_income_ratio"),
        (age.cast("bigint") * education_rank).alias("age_edu_interaction"),
    )
    features.write.mode("overwrite").parquet(f"{output_dir}/features")

    saved_features = spark.read.schema(features.schema).parquet(
        f"{output_dir}/features"
    )
    summary_aggs = [
        F.struct(
            F.lit(dtype).alias("type"), F.count_if(F.isnull(name)).alias("nulls")
        ).alias(name)
        for name, dtype in saved_features.dtypes
    ]
    saved_features.agg(*summary_aggs).write.mode("overwrite").json(
        f"{output_dir}/feature_summary"
    )
    return saved_features


def text_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features from each customer's e-mail address, note and join date."""
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    user_digits = F.nullif(F.regexp_extract("email", "user([0-9]+)@", 1), F.lit(""))
    return customers.select(
        "customer_id",
        F.substr(F.regexp_substr("email", F.lit("@[^@.]*")), F.lit(2)).alias(
            "email_domain"
        ),
        F.char_length("email").alias("email_len"),
        user_digits.try_cast("bigint").alias("user_number"),
        F.lower("note").contains("vip").cast("int").alias("is_vip"),
        F.lower("note").contains("churn").cast("int").alias("is_churn_risk"),
        F.array_size(
            F.regexp_extract_all("note", F.lit(r"\P{IsWhite_Space}+"), 0)
        ).alias("note_words"),
        F.datediff(F.lit(REFERENCE_DATE), "join_date").alias("days_since_join"),
        F.year("join_date").alias("join_year"),
        F.month("join_date").alias("join_month"),
        F.quarter("join_date").alias("join_quarter"),
        F.weekday("join_date").alias("join_weekday"),
        (F.weekday("join_date") >= 5).cast("int").alias("join_is_weekend"),
    )


def scaled_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max and z-score scaling to age, income and score, and one-hot encode the city.

    Zero-variance columns scale to null. The one-hot vector is ordered by city, ascending.
    """
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    customers = customers.replace(NON_FINITE_VALUES, None, ["income", "score"])

    numeric_cols = ["age", "income", "score"]
    statistics = customers.agg(
        *[
            F.array(F.min(name), F.max(name), F.avg(name), sample_std(name))
            for name in numeric_cols
        ]
    ).first()
    minmax_cols, zscore_cols = [], []
    for name, (low, high, mean, std) in zip(numeric_cols, statistics):
        minmax_cols.append(
            F.try_divide(F.col(name) - low, F.lit(high) - low).alias(f"{name}_minmax")
        )
        zscore_cols.append(
            F.try_divide(F.col(name) - mean, F.lit(std)).alias(f"{name}_zscore")
        )

    cities = stage_if_large(customers.select("city").dropna().distinct())
    zeros = F.array_repeat(F.lit(0), cities.count())
    one_hot = F.transform(
        zeros, lambda _, index: index.eqNullSafe(F.col("city_index")).cast("int")
    )
    cities = with_ordered_windows(
        cities, keys=[], order=["city"], city_index=position()
    )

    customers, cities = salt_hot_keys(customers, cities, ["city"])
    return customers.join(cities, ["city", "salt"], "left").select(
        "customer_id", *minmax_cols, *zscore_cols, one_hot.alias("city_one_hot")
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the city and scale the income without data leakage.

    The city's purchase rate is computed out-of-fold. Scaling statistics exclude fold 0, so it can
    serve as a test set. Folds are assigned by hashing the id, so they are stable as rows are added.
    """
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    id_hash = F.md5(F.concat(F.lit(f"{SEED}:"), F.col("customer_id").cast("string")))
    fold = F.conv(F.substring(id_hash, 1, 8), 16, 10).cast("bigint") % NUM_FOLDS
    customers = customers.replace(NON_FINITE_VALUES, None, ["income"]).withColumn(
        "fold", fold.cast("int")
    )

    low, high, mean, std = (
        customers.filter(F.col("fold") != 0)
        .agg(F.min("income"), F.max("income"), F.avg("income"), sample_std("income"))
        .first()
    )

    city_window = Window.partitionBy("city")
    oof_buyers = F.sum("buyers").over(city_window) - F.col("buyers")
    oof_count = F.sum("labelled").over(city_window) - F.col("labelled")
    purchase_rates = stage_if_large(
        customers.filter(F.col("city").isNotNull())
        .groupBy("city", "fold")
        .agg(F.sum("purchased").alias("buyers"), F.count("purchased").alias("labelled"))
        .fillna({"buyers": 0})
        .select(
            "city", "fold", F.try_divide(oof_buyers, oof_count).alias("city_target_enc")
        )
    )

    customers, purchase_rates = salt_hot_keys(
        customers, purchase_rates, ["city", "fold"]
    )
    return customers.join(purchase_rates, ["city", "fold", "salt"], "left").select(
        "customer_id",
        "fold",
        "city_target_enc",
        F.try_divide(F.col("income") - low, F.lit(high) - low).alias("income_minmax"),
        F.try_divide(F.col("income") - mean, F.lit(std)).alias("income_zscore"),
    )


def train_purchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit preprocessing and logistic regression on the training set; score all labelled customers.

    The imputation values are saved with the pipeline. Raises `RuntimeError` if the reloaded model
    does not reproduce the predictions.
    """
    outputs = ("model/pipeline", "model/fills", "predictions", "metrics")
    output_dir = resolve_output_dir(spark, output_dir, *outputs)
    customers = spark.read.schema(SHOP_CUSTOMERS).parquet(
        f"{data_dir}/shop_customers.parquet"
    )
    labelled = (
        customers.filter(F.col("purchased").isin(0, 1))
        .withColumnRenamed("purchased", "y_true")
        .select(
            "customer_id",
            "y_true",
            F.col("age").cast("double"),
            "income",
            "city",
            "vip",
        )
        .replace(NON_FINITE_VALUES, None, ["income"])
        # Add a prefix: MLlib names one-hot features after the values and rejects empty names.
        .withColumns({name: F.concat(F.lit("is_"), name) for name in ("city", "vip")})
    )
    dataset = checkpoint_for_training(
        random_split(labelled, "customer_id", ["y_true"]), "customer_id"
    )
    train = dataset.filter(F.col("split") == "train")

    impute_values = {"age": 0.0, "income": 0.0} | column_medians(
        train, ["age", "income"]
    )
    for name in ("city", "vip"):
        counts = train.filter(F.col(name).isNotNull()).groupBy(name).count()
        most_frequent = F.min_by(name, F.struct(-F.col("count"), name))
        impute_values[name] = counts.agg(most_frequent).first()[0] or "unknown"

    # Unseen categories get the last index, which the encoder drops, so they encode as all zeros.
    index_cols = ["city_index", "vip_index"]
    one_hot_cols = ["city_indicators", "vip_indicators"]
    stages = [
        VectorAssembler(inputCols=["age", "income"], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        StringIndexer(
            inputCols=["city", "vip"], outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=["scaled", *one_hot_cols], outputCol="features"),
        # MLlib averages the loss, so inverse regularisation strength C = 1 means regParam = 1 / n.
        LogisticRegression(
            labelCol="y_true", regParam=1 / train.count(), standardization=False
        ),
    ]
    pipeline = Pipeline(stages=stages).fit(train.fillna(impute_values))
    pipeline.write().overwrite().save(f"{output_dir}/model/pipeline")
    impute_df = spark.createDataFrame(pa.Table.from_pylist([impute_values]))
    impute_df.write.mode("overwrite").json(f"{output_dir}/model/fills")

    def predict(model: PipelineModel, fill_values: dict) -> DataFrame:
        y_proba = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        return (
            model.transform(dataset.fillna(fill_values))
            .select("customer_id", "y_true", "split", y_proba.alias("y_proba"))
            .withColumn("y_pred", (F.col("y_proba") > DEFAULT_THRESHOLD).cast("int"))
        )

    predict(pipeline, impute_values).write.mode("overwrite").parquet(
        f"{output_dir}/predictions"
    )
    predictions = spark.read.parquet(f"{output_dir}/predictions")

    saved_impute_values = (
        spark.read.schema(impute_df.schema).json(f"{output_dir}/model/fills").first()
    )
    rescored = predict(
        PipelineModel.load(f"{output_dir}/model/pipeline"), saved_impute_values.asDict()
    )
    if not predictions.exceptAll(rescored).isEmpty():
        raise RuntimeError(
            f"The model saved in {output_dir} does not repeat its predictions."
        )

    is_correct = (F.col("y_pred") == F.col("y_true")).cast("int")
    metrics = predictions.filter(F.col("split") == "test").agg(
        F.avg(is_correct).alias("test_accuracy")
    )
    metrics.write.mode("overwrite").json(f"{output_dir}/metrics")
    return predictions
