"""Exploratory analysis of raw loan applications: distributions, nulls, correlations, categories."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewright.functions.statistics import (
    sample_kurtosis,
    sample_skewness,
    sample_std,
)
from tablewright.operators.ordered import (
    group_size,
    group_sum,
    with_ordered_windows,
    position,
)
from tablewright.operators.parallelism import (
    run_concurrently,
    salt_hot_keys,
    repartition_across_cores,
    stage_if_large,
)
from tablewright.operators.quantiles import (
    column_medians,
    column_quantiles,
    group_quantiles,
)
from tablewright.sources.folders import resolve_output_dir
from tablewright.sources.schemas import APPLICATIONS, NON_FINITE_VALUES

NUMERIC_FEATURES = [
    "age",
    "income",
    "loan_amount",
    "credit_utilization",
    "late_payments_12m",
    "credit_score",
    "years_emp",
    "collateral",
]
GRADES = ["A", "B", "C", "D", "E"]

TUKEY_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9
Z_95 = 1.96
BALANCED_RATE_RANGE = (0.4, 0.6)
TOP_CORRELATION_PAIRS = 10

HIGH_RISK_ONLINE_FILTER = (
    "channel == 'Online' and credit_utilization > 0.6"
    " and (late_payments_12m >= 3 or loan_amount > 0.5 * income)"
)
EXTRACTED_COLUMNS = (
    "channel",
    "credit_utilization",
    "late_payments_12m",
    "loan_amount",
    "income",
)


def compute_correlations(
    loans: DataFrame, columns: Sequence[str], medians: Mapping[str, float]
) -> DataFrame:
    """Compute pairwise Pearson correlations with median imputation, ranked by magnitude in `place`.

    Centering on the median keeps means of products numerically stable and gives a constant column
    exactly zero variance. Using these means is much cheaper than calling `corr` for every pair.
    """
    centered = (
        loans.replace(NON_FINITE_VALUES, None, list(columns))
        .select(
            *[
                (F.col(name) - (medians.get(name) or 0.0)).alias(name)
                for name in columns
            ]
        )
        .fillna(0.0)
    )
    mean = {name: F.avg(name) for name in columns}
    variance = {
        name: F.avg(F.col(name) * F.col(name)) - mean[name] ** 2 for name in columns
    }
    corr_exprs = []
    for first, second in combinations(columns, 2):
        covariance = F.avg(F.col(first) * F.col(second)) - mean[first] * mean[second]
        corr_exprs.append(
            F.try_divide(covariance, F.sqrt(variance[first] * variance[second]))
        )

    correlations = zip(combinations(columns, 2), centered.agg(*corr_exprs).first())
    ranked = sorted(
        correlations, key=lambda pair: 1 if pair[1] is None else -abs(pair[1])
    )
    rows = [
        {
            "feature_1": first,
            "feature_2": second,
            "correlation": correlation,
            "place": rank,
        }
        for rank, ((first, second), correlation) in enumerate(ranked, 1)
    ]
    schema = "feature_1 string, feature_2 string, correlation double, place int"
    return loans.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)


def build_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return descriptive statistics per numeric column and write a text summary of the table.

    Null and non-finite values count as `missing` and are excluded from the other column statistics.
    """
    output_dir = resolve_output_dir(spark, output_dir, "summary")
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    loans = repartition_across_cores(loans, "application_id").drop("application_id")
    numeric_cols = [
        field.name for field in loans.schema if isinstance(field.dataType, NumericType)
    ]
    categorical_cols = [
        field.name for field in loans.schema if isinstance(field.dataType, StringType)
    ]
    loans = loans.replace(NON_FINITE_VALUES, None, numeric_cols)

    quartiles = [
        {"column_name": name, "q1": q1, "median": median, "q3": q3}
        for name, (q1, median, q3) in column_quantiles(
            loans, numeric_cols, [0.25, 0.5, 0.75]
        ).items()
    ]
    iqr_margin = TUKEY_FACTOR * (F.col("q3") - F.col("q1"))
    fences = spark.createDataFrame(
        pa.Table.from_pylist(quartiles),
        "column_name string, q1 double, median double, q3 double",
    ).withColumns(
        {
            "lower_fence": F.col("q1") - iqr_margin,
            "upper_fence": F.col("q3") + iqr_margin,
        }
    )

    value = F.col("value")
    fence_distance = F.greatest(
        F.col("lower_fence") - value, value - F.col("upper_fence")
    )
    aggregates = (
        loans.unpivot([], numeric_cols, "column_name", "value")
        .join(F.broadcast(fences), "column_name")
        .groupBy("column_name")
        .agg(
            F.count(value).alias("n"),
            F.count_if(value.isNull()).alias("missing"),
            F.avg(value).alias("mean"),
            sample_std("value").alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            sample_skewness("value").alias("skew"),
            sample_kurtosis("value").alias("kurtosis"),
            F.count_if(fence_distance > FENCE_TOLERANCE).alias("outliers"),
        )
    )
    quantile_cols = ["min_value", "q1", "median", "q3", "max_value"]
    tail_stat_cols = ["skew", "kurtosis", "lower_fence", "upper_fence", "outliers"]
    column_stats = (
        fences.join(aggregates, "column_name", "left")
        .fillna(0, ["n", "missing", "outliers"])
        .select(
            "column_name",
            "n",
            "missing",
            "mean",
            "std",
            *quantile_cols,
            *tail_stat_cols,
        )
    )

    missing_counts = [F.count_if(F.isnull(name)).alias(name) for name in loans.columns]
    totals_df = loans.agg(
        F.count("*").alias("rows"),
        F.avg(F.when(F.col("defaulted").isin(0, 1), F.col("defaulted"))).alias(
            "default_rate"
        ),
        F.struct(*missing_counts).alias("missing"),
    )
    medians = {row["column_name"]: row["median"] for row in quartiles}
    column_stats_arrow, totals, top_pair = run_concurrently(
        spark,
        [
            column_stats.toArrow,
            totals_df.first,
            lambda: compute_correlations(loans, numeric_cols, medians).first(),
        ],
    )

    outlier_counts = {
        row["column_name"]: row["outliers"] for row in column_stats_arrow.to_pylist()
    }
    lines = [
        f"Shape: {totals.rows} rows, {len(loans.columns)} columns beside the id",
        f"Numeric: {', '.join(numeric_cols)}",
        f"Categorical: {', '.join(categorical_cols)}",
    ]
    for heading, counts in (
        ("Missing values:", totals.missing.asDict()),
        ("Outliers:", outlier_counts),
    ):
        section_lines = [
            f"  {name}: {n} ({n / totals.rows:.1%})" for name, n in counts.items() if n
        ]
        lines += [heading, *(section_lines or ["  none"])]
    if totals.default_rate is not None:
        is_balanced = (
            BALANCED_RATE_RANGE[0] < totals.default_rate < BALANCED_RATE_RANGE[1]
        )
        lines.append(f"Default rate: {totals.default_rate:.2%}")
        lines.append(f"Class balance: {'balanced' if is_balanced else 'imbalanced'}")
    if top_pair.correlation is not None:
        pair_label = f"{top_pair.feature_1} and {top_pair.feature_2}"
        lines.append(f"Strongest correlation: {pair_label}, {top_pair.correlation:.3f}")
    summary = spark.createDataFrame(pa.table({"text": ["\n".join(lines)]}))
    summary.write.mode("overwrite").text(f"{output_dir}/summary")
    return spark.createDataFrame(column_stats_arrow)


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per column, and the rows each drop rule would remove, in one pass.

    `keep_column` is false for columns with more than half of their values missing.
    """
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    loans = loans.drop("application_id")
    is_missing = {
        name: (
            F.isnull(name) | F.isnan(name) if data_type == "double" else F.isnull(name)
        )
        for name, data_type in loans.dtypes
    }
    drop_rules = {
        "(any)": reduce(operator.or_, is_missing.values()),
        "(all)": reduce(operator.and_, is_missing.values()),
        "(age or income)": is_missing["age"] | is_missing["income"],
    }
    audit_structs = []
    for subject, condition in (is_missing | drop_rules).items():
        null_count_expr = (
            F.count_if(F.isnull(subject)) if subject in loans.columns else F.lit(None)
        )
        audit_structs.append(
            F.struct(
                F.lit(subject).alias("subject"),
                null_count_expr.alias("null_count"),
                F.count_if(condition).alias("missing"),
            )
        )

    row_count = F.col("rows")
    missing_count = F.col("missing")
    null_count = F.col("null_count")
    meets_completeness_threshold = row_count - missing_count >= F.floor(row_count / 2)
    return (
        loans.agg(F.count("*").alias("rows"), F.array(*audit_structs).alias("subjects"))
        .select("rows", F.inline("subjects"))
        .select(
            "subject",
            "null_count",
            (missing_count - null_count).alias("nan_count"),
            "missing",
            F.try_divide(100 * missing_count, row_count).alias("missing_pct"),
            F.when(null_count.isNotNull(), meets_completeness_threshold).alias(
                "keep_column"
            ),
        )
    )


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are mostly missing, then drop rows that still have missing values.

    Dropping rows first would remove most of them because of the sparse columns.
    """
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    double_cols = [name for name, data_type in loans.dtypes if data_type == "double"]
    loans = loans.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in double_cols}
    )
    row_count, *non_null_counts = loans.agg(
        F.count("*"), *map(F.count, loans.columns)
    ).first()
    sparse_cols = [
        name
        for name, count in zip(loans.columns, non_null_counts)
        if count < row_count // 2
    ]
    return loans.drop(*sparse_cols).dropna()


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute six columns with column-specific strategies and count the imputed values per row.

    Income uses the median for its loan purpose, falling back to the overall median.
    """
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    imputed_cols = [
        "age",
        "loan_purpose",
        "credit_score",
        "years_emp",
        "home_ownership",
        "income",
    ]
    median_cols = ["credit_score", "years_emp", "income"]
    loans = (
        loans.replace(NON_FINITE_VALUES, None, median_cols)
        .withColumn(
            "filled_cells", sum(F.isnull(name).cast("int") for name in imputed_cols)
        )
        .fillna({"age": -1, "loan_purpose": "Unknown"})
    )

    medians = column_medians(loans, median_cols)
    ownership_mode = (
        loans.filter(F.col("home_ownership").isNotNull())
        .groupBy("home_ownership")
        .count()
        .orderBy(F.desc("count"), "home_ownership")
        .select("home_ownership")
        .limit(1)
    )
    purpose_medians = stage_if_large(
        group_quantiles(loans, ["loan_purpose"], "income", {"typical": 0.5})
    )

    loans, purpose_medians = salt_hot_keys(loans, purpose_medians, ["loan_purpose"])
    return (
        loans.join(purpose_medians, ["loan_purpose", "salt"], "left")
        .withColumn("income", F.coalesce("income", "typical"))
        .withColumn(
            "home_ownership", F.coalesce("home_ownership", ownership_mode.scalar())
        )
        .fillna(medians)
        .select("application_id", *imputed_cols, "filled_cells")
    )


def rank_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs of numeric columns by absolute correlation after median imputation."""
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    columns = [*NUMERIC_FEATURES, "defaulted"]
    pairs = compute_correlations(loans, columns, column_medians(loans, columns))
    return pairs.withColumn("in_top_ten", F.col("place") <= TOP_CORRELATION_PAIRS)


def compare_feature_means_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's mean between repaid and defaulted loans."""
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    # Cast age to double so that `fillna` does not truncate a fractional median.
    loans = loans.withColumn("age", F.col("age").cast("double"))
    medians = column_medians(loans, NUMERIC_FEATURES)
    imputed = loans.replace(NON_FINITE_VALUES, None, NUMERIC_FEATURES).fillna(medians)

    is_repaid = F.col("defaulted") == 0
    is_defaulted = F.col("defaulted") == 1
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count_if(is_repaid).alias("n_repaid"),
            F.count_if(is_defaulted).alias("n_defaulted"),
            F.avg(F.when(is_repaid, F.col(name))).alias("mean_repaid"),
            F.avg(F.when(is_defaulted, F.col(name))).alias("mean_defaulted"),
        )
        for name in NUMERIC_FEATURES
    ]
    mean_diff = F.col("mean_defaulted") - F.col("mean_repaid")
    return (
        imputed.agg(F.array(*feature_stats).alias("contrasts"))
        .select(F.inline("contrasts"))
        .withColumn("diff_pct", F.try_divide(100 * mean_diff, "mean_repaid"))
    )


def compute_category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's frequency, rank, and default rate with a 95% confidence interval."""
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    categorical_cols = [
        field.name for field in loans.schema if isinstance(field.dataType, StringType)
    ]
    label = F.when(F.col("defaulted").isin(0, 1), F.col("defaulted"))
    category_stats = stage_if_large(
        loans.unpivot("defaulted", categorical_cols, "column_name", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("n"),
            F.count(label).alias("labelled"),
            F.avg(label).alias("default_rate"),
        )
        .withColumn("rarity", -F.col("n"))
    )
    ranked = with_ordered_windows(
        category_stats,
        keys=["column_name"],
        order=["rarity", "category"],
        index=position(),
        cardinality=group_size(),
        filled=group_sum("n"),
    )

    rate = F.col("default_rate")
    margin = Z_95 * F.sqrt(F.try_divide(rate * (1 - rate), "labelled"))
    return ranked.select(
        "column_name",
        "category",
        "n",
        (F.col("n") / F.col("filled")).alias("share"),
        F.col("cardinality").cast("int"),
        (F.col("index") + 1).cast("int").alias("place"),
        "labelled",
        "default_rate",
        (rate - margin).alias("ci_low"),
        (rate + margin).alias("ci_high"),
    )


def build_grade_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate applications by region and grade, with totals and row proportions."""
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    counts = {
        f"n_{grade.lower()}": F.count_if(F.col("grade") == grade) for grade in GRADES
    }
    counts["n_total"] = F.count("*")
    region_counts = (
        loans.filter(F.col("region").isNotNull() & F.col("grade").isin(GRADES))
        .groupBy("region")
        .agg(
            F.lit(False).alias("is_total"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    grand_total = region_counts.agg(
        F.lit("Total").alias("region"),
        F.lit(True).alias("is_total"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
    )
    suffixes = [grade.lower() for grade in GRADES]
    shares = {
        f"share_{suffix}": F.try_divide(f"n_{suffix}", "n_total") for suffix in suffixes
    }
    return region_counts.unionByName(grand_total).withColumns(shares)


def filter_by_condition(df: DataFrame, condition: str) -> DataFrame:
    """Replace NaN with null, then filter rows by a Spark SQL predicate.

    Spark would otherwise treat NaN as larger than any number. The predicate runs as unsanitized
    SQL, so it must come from someone authorized to read the session's tables.
    """
    try:
        return df.replace(math.nan, None).filter(condition)
    except ParseException as error:
        raise ValueError(f"The condition {condition!r} is malformed.") from error
    except AnalysisException as error:
        if (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            unresolved_col = error.getMessageParameters()["objectName"]
            available_cols = ", ".join(df.columns)
            raise ValueError(
                f"There is no column {unresolved_col}. The columns are {available_cols}."
            ) from error
        raise ValueError(
            f"{condition!r} is no valid condition: {error.getMessage()}"
        ) from error


def condition_extract(
    spark: SparkSession,
    data_dir: str,
    condition: str = HIGH_RISK_ONLINE_FILTER,
    columns: Sequence[str] = EXTRACTED_COLUMNS,
) -> DataFrame:
    """Extract the applications matching a SQL predicate, which may reference any input column."""
    loans = spark.read.schema(APPLICATIONS).parquet(
        f"{data_dir}/credit_applications.parquet"
    )
    return filter_by_condition(loans, condition).select("application_id", *columns)
