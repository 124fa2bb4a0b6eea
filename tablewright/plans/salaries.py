"""Department salary statistics, outlier detection, and data for salary distribution plots.

These jobs do not deduplicate the employee export: an employee is counted once per row.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.statistics import sample_skewness, sample_std
from tablewright.operators.ordered import with_ordered_windows, position
from tablewright.operators.parallelism import salt_hot_keys, stage_if_large
from tablewright.operators.quantiles import (
    column_medians,
    column_quantiles,
    cumulative_value_counts,
    group_quantiles,
    linear_quantile,
)
from tablewright.operators.reducers import Reducer, gini, reduce_groups, trimmed_mean
from tablewright.sources.folders import resolve_output_dir
from tablewright.sources.schemas import EMPLOYEES

# Each department's target salary and budget.
DEPARTMENT_PLANS = [
    {"dept": "Eng", "target": 100_000, "budget": 5_000_000},
    {"dept": "HR", "target": 70_000, "budget": 2_000_000},
    {"dept": "Sales", "target": 75_000, "budget": 3_000_000},
    {"dept": "Finance", "target": 90_000, "budget": 2_500_000},
    {"dept": "Legal", "target": 85_000, "budget": 1_500_000},
]
JOB_LEVELS = ("Junior", "Mid", "Senior")
HIGH_RATING_THRESHOLD = 4.0
HIGH_SALARY_THRESHOLD = 75_000
TOP_N_PER_DEPT = 2
PAY_REDUCERS = {"gini": gini(), "trimmed_mean": trimmed_mean(0.1)}

# Outlier parameters: z-score threshold, IQR multiplier, and the fraction winsorised in each tail.
Z_SCORE_THRESHOLD = 3.0
TUKEY_FACTOR = 1.5
WINSOR_TAIL = 0.01
WINSOR_TAILS_BY_COLUMN = {"age": 0.005, "salary": WINSOR_TAIL}
OUTLIER_RULES = ("z", "iqr", "mad")

# Modified z-score (Iglewicz and Hoaglin): scale factor, threshold and guard against MAD = 0.
MAD_FACTOR = 0.6745
MAD_THRESHOLD = 3.5
MAD_EPSILON = 1e-9

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
REPORTED_PERCENTILES = [1, 25, 50, 75, 99]
BOOTSTRAP_SEED = 13

_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 10


def get_engineers_above_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engineers who earn more than their department's target of 100,000."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    engineers = employees.filter((F.col("dept") == "Eng") & (F.col("salary") > 100_000))
    return engineers.select("row_no", "emp_id", "country", "job_level", "age", "salary")


def summarize_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's mean salary, maximum rating and row count."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    return employees.groupBy("dept").agg(
        F.avg("salary").alias("avg_salary"),
        F.max(F.nanvl("rating", F.lit(None))).alias("best_rating"),
        F.count("*").alias("headcount"),
    )


def rank_pay_under_forty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank department and country groups by the mean salary of employees under 40."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    return (
        employees.filter(F.col("age") < 40)
        .groupBy("dept", "country")
        .agg(F.avg("salary").alias("avg_salary"), F.count("*").alias("headcount"))
        .orderBy(F.desc_nulls_last("avg_salary"))
    )


def compute_budget_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee row to its department budget and compute salary as a percentage of it."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    dept_plans = spark.createDataFrame(pa.Table.from_pylist(DEPARTMENT_PLANS))
    budget_pct = (100.0 * F.col("salary") / F.col("budget")).alias("budget_pct")
    return employees.join(F.broadcast(dept_plans), "dept", "left").select(
        "row_no", "emp_id", "dept", "salary", "budget", budget_pct
    )


def compare_salaries_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's salaries with its target and its budget."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    dept_plans = spark.createDataFrame(pa.Table.from_pylist(DEPARTMENT_PLANS))
    return (
        employees.join(F.broadcast(dept_plans), "dept", "left")
        .groupBy("dept", "target", "budget")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if(F.col("salary") > F.col("target")).alias("above_target"),
            (F.avg("salary") / F.col("target") - 1).alias("avg_vs_target"),
            (100 * F.avg("salary") / F.col("budget")).alias("avg_budget_pct"),
        )
    )


def get_top_salaries_per_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two highest salaries in each department.

    Spark also applies the limit before the shuffle, so even the largest department shuffles only
    two rows per input partition.
    """
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    rank = F.row_number().over(
        Window.partitionBy("dept").orderBy(F.desc("salary"), "row_no")
    )
    return (
        employees.filter(F.col("dept").isNotNull() & F.col("salary").isNotNull())
        .select("dept", rank.alias("place"), "emp_id", "job_level", "salary")
        .filter(F.col("place") <= TOP_N_PER_DEPT)
    )


def compute_salary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics by department and country, overall and for high performers."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    is_high_performer = F.nanvl("rating", F.lit(None)) >= HIGH_RATING_THRESHOLD
    employees = employees.withColumn(
        "high_salary", F.when(is_high_performer, F.col("salary"))
    )

    # Invert the row number to break salary ties in favour of the earliest row.
    sort_key = F.when(
        F.col("salary").isNotNull(), F.struct("salary", F.bitwise_not("row_no"))
    )
    stats = employees.groupBy("dept", "country").agg(
        F.count("*").alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        sample_std("salary").alias("std_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.coalesce(F.sum("bonus"), F.lit(0)).alias("total_bonus"),
        F.max_by("emp_id", sort_key).alias("top_emp_id"),
        F.count_if(is_high_performer).alias("high_count"),
        F.avg("high_salary").alias("high_avg_salary"),
    )

    salaries = employees.unpivot(
        ["dept", "country"], ["salary", "high_salary"], "kind", "amount"
    )
    medians = (
        group_quantiles(
            salaries, ["dept", "country", "kind"], "amount", {"median": 0.5}
        )
        .groupBy("dept", "country")
        .pivot("kind", ["salary", "high_salary"])
        .max("median")
        .toDF("median_dept", "median_country", "median_salary", "high_median_salary")
    )

    # Use a null-safe join because a null department or country forms its own group.
    join_condition = [
        F.col("dept").eqNullSafe(F.col("median_dept")),
        F.col("country").eqNullSafe(F.col("median_country")),
    ]
    return stats.join(medians, join_condition, "left").select(
        "dept",
        "country",
        "headcount",
        "avg_salary",
        "median_salary",
        "std_salary",
        "min_salary",
        "max_salary",
        "total_bonus",
        "top_emp_id",
        "high_count",
        (F.col("high_count") / F.col("headcount")).alias("high_rate"),
        "high_avg_salary",
        "high_median_salary",
    )


def rank_salaries_within_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salary's deviation from the mean, rank and quartile band within its department.

    The statistics are aggregated and joined back. A window partitioned by department would be more
    concise, but would process the largest department in a single task.
    """
    source = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    # Structs with null fields compare equal, so wrapping the job level gives a null-safe join key.
    employees = source.filter(
        F.col("dept").isNotNull() & F.col("salary").isNotNull()
    ).select("row_no", "dept", "salary", F.struct("job_level").alias("level"))

    value_counts = stage_if_large(
        cumulative_value_counts(employees, ["dept"], "salary")
    )
    # Ties get the average rank.
    salary_rank = F.col("size") - F.col("through") + (F.col("n") + 1) / 2
    ranks = value_counts.select("dept", "value", salary_rank).toDF(
        "dept", "salary", "salary_rank"
    )
    quartiles = value_counts.groupBy("dept").agg(
        linear_quantile(0.25).alias("q1"), linear_quantile(0.75).alias("q3")
    )
    dept_stats = employees.groupBy("dept").agg(
        F.avg("salary").alias("dept_mean"), sample_std("salary").alias("dept_std")
    )
    stats = stage_if_large(
        employees.groupBy("dept", "level")
        .agg(F.avg("salary").alias("level_mean"))
        .join(dept_stats, "dept")
        .join(quartiles, "dept")
    )

    salted, ranks = salt_hot_keys(employees, ranks, ["dept", "salary"])
    ranked = salted.join(ranks, ["dept", "salary", "salt"])
    ranked, stats = salt_hot_keys(
        ranked, stats, ["dept", "level"], sample_from=employees
    )
    joined = ranked.join(stats, ["dept", "level", "salt"])

    salary = F.col("salary")
    vs_mean = F.col("salary") - F.col("dept_mean")
    band = (
        F.when(salary < F.col("q1"), "Low")
        .when(salary > F.col("q3"), "High")
        .otherwise("Mid")
    )
    return joined.select(
        "row_no",
        "dept",
        "dept_mean",
        vs_mean.alias("vs_mean"),
        F.try_divide(vs_mean, "dept_std").alias("salary_z"),
        "salary_rank",
        "level_mean",
        band.alias("band"),
        (F.col("dept_mean") > HIGH_SALARY_THRESHOLD).alias("high_pay_dept"),
    )


def compute_pay_inequality(
    spark: SparkSession, data_dir: str, reducers: Mapping[str, Reducer] = PAY_REDUCERS
) -> DataFrame:
    """Compute the Gini coefficient and trimmed mean of each department's positive salaries.

    Pass custom `reducers` to compute different aggregate columns.
    """
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    return reduce_groups(
        employees.filter(F.col("salary") > 0), ["dept"], "salary", reducers
    )


def pivot_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean salary by department and job level, with row and column totals.

    Totals are averaged over the underlying rows rather than over the group means.
    """
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    sums = (
        employees.filter(F.col("dept").isNotNull() & F.col("salary").isNotNull())
        .filter(F.col("job_level").isin(*JOB_LEVELS))
        .groupBy("dept", "job_level")
        .agg(F.sum("salary").alias("total"), F.count("*").alias("n"))
    )
    aggs = []
    for level in JOB_LEVELS:
        is_level = F.col("job_level") == level
        mean = F.sum(F.when(is_level, F.col("total"))) / F.sum(
            F.when(is_level, F.col("n"))
        )
        aggs.append(mean.alias(level.lower()))
    aggs.append((F.sum("total") / F.sum("n")).alias("all_levels"))

    by_dept = sums.groupBy("dept").agg(F.lit(False).alias("is_total"), *aggs)
    totals = sums.agg(F.lit("All").alias("dept"), F.lit(True).alias("is_total"), *aggs)
    return by_dept.unionByName(totals)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag salary outliers using the z-score, IQR and MAD rules, and add the winsorised salary."""
    salary = F.col("salary")
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    employees = employees.filter(salary.isNotNull())

    mean, std = employees.agg(F.avg("salary"), sample_std("salary")).first()
    probabilities = [WINSOR_TAIL, 0.25, 0.5, 0.75, 1 - WINSOR_TAIL]
    quantiles = column_quantiles(employees, ["salary"], probabilities)["salary"]
    lower_cap, q1, median, q3, upper_cap = [
        F.lit(value).cast("double") for value in quantiles
    ]
    employees = employees.withColumn("deviation", F.abs(salary - median))
    mad = column_medians(employees, ["deviation"]).get("deviation", 0.0)

    margin = TUKEY_FACTOR * (q3 - q1)
    return employees.select(
        "row_no",
        "salary",
        (F.try_divide(F.abs(salary - mean), F.lit(std)) > Z_SCORE_THRESHOLD).alias(
            "z_outlier"
        ),
        (~salary.between(q1 - margin, q3 + margin)).alias("iqr_outlier"),
        (MAD_FACTOR * F.col("deviation") / (mad + MAD_EPSILON) > MAD_THRESHOLD).alias(
            "mad_outlier"
        ),
        F.least(F.greatest(salary, lower_cap), upper_cap).alias("winsorized"),
    ).fillna({"z_outlier": False})


def treat_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect age and salary outliers (z-score, IQR, MAD) and write winsorised and filtered tables.

    The filtered table excludes rows with either value outside the IQR fences. The `report` output
    contains each column's fences, caps and outlier counts per rule, and the number of rows removed.
    """
    output_dir = resolve_output_dir(
        spark, output_dir, "capped_staff", "kept_staff", "report"
    )
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")

    flagged, report_aggs = employees, []
    for name, tail in WINSOR_TAILS_BY_COLUMN.items():
        value, rules_col = F.col(name), f"{name}_rules"
        mean, std = employees.agg(F.avg(name), sample_std(name)).first()
        quantiles = column_quantiles(
            employees, [name], [tail, 0.25, 0.5, 0.75, 1 - tail]
        )[name]
        lower_cap, q1, median, q3, upper_cap = [
            F.lit(q).cast("double") for q in quantiles
        ]
        deviation = F.abs(value - median)
        mad = column_medians(employees.select(deviation.alias("mad")), ["mad"]).get(
            "mad", 0.0
        )

        lower_fence = q1 - TUKEY_FACTOR * (q3 - q1)
        upper_fence = q3 + TUKEY_FACTOR * (q3 - q1)
        violations = F.array(
            F.when(
                F.try_divide(F.abs(value - mean), F.lit(std)) > Z_SCORE_THRESHOLD, "z"
            ),
            F.when(~value.between(lower_fence, upper_fence), "iqr"),
            F.when(MAD_FACTOR * deviation / (mad + MAD_EPSILON) > MAD_THRESHOLD, "mad"),
        )
        capped = F.when(
            value.isNotNull(), F.least(F.greatest(value, lower_cap), upper_cap)
        )
        flagged = flagged.withColumns(
            {rules_col: F.array_compact(violations), f"{name}_capped": capped}
        )
        report_aggs.append(
            F.struct(
                F.array(lower_fence, upper_fence).alias("fences"),
                F.array(lower_cap, upper_cap).alias("caps"),
                *[
                    F.count_if(F.array_contains(rules_col, rule)).alias(rule)
                    for rule in OUTLIER_RULES
                ],
            ).alias(name)
        )
    is_inlier = ~F.array_contains(F.concat("age_rules", "salary_rules"), "iqr")
    flagged = flagged.withColumn("kept", is_inlier)

    report = flagged.agg(*report_aggs, F.count_if(~F.col("kept")).alias("removed_rows"))
    report.write.mode("overwrite").json(f"{output_dir}/report")
    winsorized = flagged.withColumns(
        {name: F.col(f"{name}_capped") for name in WINSOR_TAILS_BY_COLUMN}
    )
    winsorized.select(*employees.columns).write.mode("overwrite").parquet(
        f"{output_dir}/capped_staff"
    )
    inliers = flagged.filter(F.col("kept")).select(*employees.columns)
    inliers.write.mode("overwrite").parquet(f"{output_dir}/kept_staff")
    return flagged.select(
        "row_no", "age_rules", "salary_rules", "age_capped", "salary_capped", "kept"
    )


def compare_outlier_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare statistics of original, winsorised, outlier-filtered and log-transformed salaries."""
    salary = F.col("salary")
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    employees = employees.filter(salary.isNotNull()).select(
        salary.cast("double"), "age"
    )

    probabilities = [WINSOR_TAIL, 0.25, 0.75, 1 - WINSOR_TAIL]
    quantiles = column_quantiles(employees, ["salary", "age"], probabilities)
    lower_cap, _, _, upper_cap = quantiles["salary"]
    is_inlier = F.lit(True)
    for name, (_, q1, q3, _) in quantiles.items():
        if q1 is not None:
            margin = TUKEY_FACTOR * (q3 - q1)
            is_inlier &= F.col(name).isNull() | F.col(name).between(
                q1 - margin, q3 + margin
            )

    strategies = {
        "original": salary,
        "winsorized": F.least(F.greatest(salary, F.lit(lower_cap)), F.lit(upper_cap)),
        "dropped": F.when(is_inlier, salary),
        "log": F.log1p(F.greatest(salary, F.lit(1))),
    }
    summaries = [
        F.struct(
            F.lit(name).alias("strategy"),
            F.count(name).alias("n"),
            F.avg(name).alias("mean"),
            sample_std(name).alias("std"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            sample_skewness(name).alias("skew"),
        )
        for name in strategies
    ]
    stats = employees.withColumns(strategies).agg(
        F.array(*summaries).alias("summaries")
    )
    return stats.select(F.inline("summaries"))


def compute_salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count salaries per job level in shared equal-width bins; the last bin is right-inclusive."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    employees = employees.filter(
        F.col("job_level").isNotNull() & F.col("salary").isNotNull()
    )

    salary = F.col("salary").cast("double")
    low, high = (
        employees.agg(F.min(salary).alias("low"), F.max(salary).alias("high"))
        .fillna(0)
        .first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_index = F.floor(HISTOGRAM_BINS * (salary - low) / (high - low)).cast("int")
    last_bin = F.lit(HISTOGRAM_BINS - 1)
    return (
        employees.groupBy("job_level", F.least(bin_index, last_bin).alias("bin"))
        .count()
        .groupBy("job_level")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "count_of_bin"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .select(
            "job_level",
            "bin",
            (low + F.col("bin") * (high - low) / HISTOGRAM_BINS).alias("bin_start"),
            (low + (F.col("bin") + 1) * (high - low) / HISTOGRAM_BINS).alias("bin_end"),
            F.coalesce(F.try_element_at("count_of_bin", "bin"), F.lit(0)).alias("n"),
        )
    )


def compute_salary_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles, whiskers and outlier counts for each job level."""
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    employees = employees.filter(F.col("job_level").isNotNull())

    value_counts = stage_if_large(
        cumulative_value_counts(employees, ["job_level"], "salary")
    )
    quartiles = stage_if_large(
        value_counts.groupBy("job_level").agg(
            linear_quantile(0.25).alias("q1"),
            linear_quantile(0.5).alias("median"),
            linear_quantile(0.75).alias("q3"),
        )
    )

    salary = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower_fence = q1 - TUKEY_FACTOR * (q3 - q1)
    upper_fence = q3 + TUKEY_FACTOR * (q3 - q1)
    inlier_salary = F.when(salary.between(lower_fence, upper_fence), salary)
    value_counts, quartiles = salt_hot_keys(value_counts, quartiles, ["job_level"])
    return (
        value_counts.join(quartiles, ["job_level", "salt"])
        .groupBy("job_level")
        .agg(
            F.sum("n").alias("n"),
            F.first("q1").alias("q1"),
            F.first("median").alias("median"),
            F.first("q3").alias("q3"),
            F.min(F.least(inlier_salary, q1)).alias("whisker_low"),
            F.max(F.greatest(inlier_salary, q3)).alias("whisker_high"),
            F.sum(F.when(salary < lower_fence, F.col("n")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(F.when(salary > upper_fence, F.col("n")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def estimate_salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) of salary per job level using Scott's rule.

    Salaries are pre-aggregated into bins of 1/64 bandwidth, and the kernel is truncated at ten
    bandwidths. This costs one aggregation and stays within 0.3% of the exact KDE. Job levels with
    zero variance have no density and produce no rows.
    """
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    employees = employees.filter(
        F.col("job_level").isNotNull() & F.col("salary").isNotNull()
    )
    employees = employees.select("job_level", F.col("salary").cast("double"))

    bandwidth = F.col("bandwidth")
    origin = F.col("origin")
    step = F.col("step")
    low = F.col("low")
    high = F.col("high")
    max_grid_index = F.lit(DENSITY_POINTS - 1)
    grids = stage_if_large(
        employees.groupBy("job_level")
        .agg(
            F.min("salary").alias("low"),
            F.max("salary").alias("high"),
            F.count("*").alias("size"),
            (F.stddev_samp("salary") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        )
        .filter(low < high)
        .withColumn("origin", low - 3 * bandwidth)
        .withColumn("step", (high - low + 6 * bandwidth) / max_grid_index)
    )

    offset = F.col("salary") - origin
    employees, salted_grids = salt_hot_keys(employees, grids, ["job_level"])
    bins = (
        employees.join(salted_grids, ["job_level", "salt"])
        .withColumn("cell", F.floor(offset / bandwidth * _CELLS_PER_BANDWIDTH))
        .groupBy("job_level", "bandwidth", "step", "cell")
        .agg(F.count("*").alias("n"), F.avg(offset).alias("centre"))
    )

    centre = F.col("centre")
    kernel_radius = _KERNEL_CUTOFF * bandwidth
    start_index = F.greatest(F.floor((centre - kernel_radius) / step), F.lit(0)).cast(
        "int"
    )
    end_index = F.least(F.ceil((centre + kernel_radius) / step), max_grid_index).cast(
        "int"
    )
    distance = (F.col("grid_index") * step - centre) / bandwidth
    kernel_sums = (
        bins.withColumn("grid_index", F.explode(F.sequence(start_index, end_index)))
        .groupBy("job_level", "grid_index")
        .agg(F.sum(F.col("n") * F.exp(-distance * distance / 2)).alias("mass"))
    )
    return (
        grids.withColumn("grid_index", F.explode(F.sequence(F.lit(0), max_grid_index)))
        .join(kernel_sums, ["job_level", "grid_index"], "left")
        .fillna({"mass": 0.0})
        .select(
            "job_level",
            "grid_index",
            (origin + F.col("grid_index") * step).alias("x"),
            "bandwidth",
            (
                F.col("mass") / (F.col("size") * bandwidth * math.sqrt(2 * math.pi))
            ).alias("density"),
        )
    )


def estimate_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's salary quantiles in a single pass using a compact quantile sketch.

    Each estimate is a salary observed in that country, with a relative rank error of at most 0.01%.
    """
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    probabilities = [percentile / 100 for percentile in REPORTED_PERCENTILES]
    return (
        employees.filter(F.col("country").isNotNull() & F.col("salary").isNotNull())
        .groupBy("country")
        .agg(
            F.count("*").alias("n"),
            F.lit(REPORTED_PERCENTILES).alias("percent"),
            F.percentile_approx("salary", probabilities, accuracy=10_000).alias(
                "salary_at"
            ),
        )
        .select("country", "n", F.inline(F.arrays_zip("percent", "salary_at")))
        .select("country", "percent", "n", "salary_at")
    )


def draw_bootstrap_sample(
    spark: SparkSession, data_dir: str, seed: int = BOOTSTRAP_SEED
) -> DataFrame:
    """Draw a full-size sample with replacement, returning each sampled row once with `times_drawn`.

    Each draw is hashed to a row index. `DataFrame.sample` would only approximate the sample size,
    and its result would depend on the file layout.
    """
    employees = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    employees = employees.select("row_no", "emp_id", "salary")
    row_count = employees.count()
    draw_counts = (
        spark.range(row_count)
        .groupBy(F.pmod(F.xxhash64(F.lit(seed), "id"), row_count).alias("position"))
        .agg(F.count("*").cast("int").alias("times_drawn"))
    )
    indexed = with_ordered_windows(
        employees, keys=[], order=["row_no"], position=position()
    )
    return indexed.join(draw_counts, "position").drop("position")
