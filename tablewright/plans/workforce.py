"""Jobs on the employee export: deduplication, reporting, format conversion and reshaping."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.parallelism import (
    run_concurrently,
    salt_hot_keys,
    repartition_across_cores,
    stage_if_large,
)
from tablewright.operators.quantiles import cumulative_value_counts, group_quantiles
from tablewright.sources.folders import (
    find_paths,
    has_quoted_line_breaks,
    resolve_output_dir,
    create_scratch_dir,
)
from tablewright.sources.schemas import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, EMPLOYEES

VALID_SALARY_RANGE = (20_000, 500_000)
SALARY_BANDS = ("Low", "Mid", "High", "Executive")
NUM_TOP_EARNERS = 10

FILE_FORMATS = ("csv", "json", "ndjson", "parquet_snappy", "parquet_zstd")
INFERENCE_SAMPLING_RATIO = 0.1
MEASURES = ("salary", "bonus", "age", "years_exp", "rating")

# A JSON array file is not splittable, so limit its size to what a single task can handle.
_ARROW_BATCHES_PER_JSON_FILE = 10


def enrich_staff(raw: DataFrame) -> DataFrame:
    """Deduplicate and filter employees, then add their salary band and performance tier.

    Keeps the first row per `emp_id` if it has a department and a salary in the valid range.
    Spark also applies the row number filter before the shuffle, so a heavily duplicated ID
    shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy("emp_id").orderBy("row_no"))
    salary = F.col("salary")
    rating = F.nanvl("rating", F.lit(None))
    salary_band = (
        F.when(salary < 60_000, "Low")
        .when(salary < 100_000, "Mid")
        .when(salary < 150_000, "High")
        .otherwise("Executive")
    )
    perf_tier = (
        F.when(rating >= 4.0, "Top").when(rating >= 2.5, "Solid").otherwise("Develop")
    )
    return (
        raw.withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
        .filter(F.col("dept").isNotNull() & salary.between(*VALID_SALARY_RANGE))
        .select(
            *raw.columns, salary_band.alias("salary_band"), perf_tier.alias("perf_tier")
        )
    )


def run_workforce_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the `employees.csv` export in `input_dir`, and summarise each department.

    Writes the enriched staff table as Parquet, the summary as CSV, and a JSON profile of the
    source with its row count, column types, null counts and number of rows removed.
    """
    path = f"{input_dir}/employees.csv"
    if not find_paths(spark, path):
        raise FileNotFoundError(f"Export employees to {path} first.")
    output_dir = resolve_output_dir(
        spark, output_dir, "enriched_staff", "department_summary", "source"
    )
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(
        path, EMPLOYEES, multiLine=has_quoted_line_breaks(spark, path)
    )
    # Two outputs read the export, so stage it to avoid repeating the expensive CSV parsing.
    raw = stage_if_large(raw)

    enriched = enrich_staff(raw)
    enriched.write.mode("overwrite").parquet(
        f"{output_dir}/enriched_staff", compression="zstd"
    )
    staff = spark.read.schema(enriched.schema).parquet(f"{output_dir}/enriched_staff")

    column_stats = [
        F.struct(
            F.lit(dtype).alias("type"), F.count_if(F.isnull(name)).alias("nulls")
        ).alias(name)
        for name, dtype in raw.dtypes
    ]
    source_profile = (
        raw.agg(F.count("*").alias("rows"), F.struct(*column_stats).alias("columns"))
        .withColumn("kept_rows", staff.agg(F.count("*")).scalar())
        .withColumn("removed_rows", F.col("rows") - F.col("kept_rows"))
    )

    bands = {f"band_{band.lower()}": band for band in SALARY_BANDS}
    dept_stats = staff.groupBy("dept").agg(
        F.count("*").alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("years_exp").alias("avg_exp"),
        F.count_if(F.col("perf_tier") == "Top").alias("top_performers"),
        *[
            F.count_if(F.col("salary_band") == band).alias(name)
            for name, band in bands.items()
        ],
    )
    medians = group_quantiles(staff, ["dept"], "salary", {"median_salary": 0.5})
    summary = dept_stats.join(medians, "dept").select(
        "dept",
        "headcount",
        "avg_salary",
        "median_salary",
        "max_salary",
        "avg_exp",
        "top_performers",
        (100 * F.col("top_performers") / F.col("headcount")).alias("top_pct"),
        *bands,
    )

    summary_path = f"{output_dir}/department_summary"
    summary_writer = summary.orderBy(F.desc("avg_salary")).write.options(
        **CSV_WRITE_OPTIONS
    )
    writes = [
        lambda: summary_writer.mode("overwrite").csv(summary_path),
        lambda: source_profile.write.mode("overwrite").json(f"{output_dir}/source"),
    ]
    run_concurrently(spark, writes)
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        summary_path, summary.schema, multiLine=True
    )


def workforce_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staff table as CSV and run the workforce report on the export."""
    export_dir = create_scratch_dir(spark)
    staff = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    writer = repartition_across_cores(staff, "row_no").write.options(
        **CSV_WRITE_OPTIONS
    )
    writer.csv(f"{export_dir}/employees.csv")
    return run_workforce_report(spark, export_dir, output_dir)


def assess_retention_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise at-risk employees and compute experience quartiles for each department.

    At-risk employees have a high salary, little experience and the lowest performance tier.
    """
    output_dir = resolve_output_dir(spark, output_dir, "enriched_staff")
    enriched = enrich_staff(
        spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    )
    enriched.write.mode("overwrite").parquet(
        f"{output_dir}/enriched_staff", compression="zstd"
    )
    staff = spark.read.schema(enriched.schema).parquet(f"{output_dir}/enriched_staff")

    is_at_risk = (
        F.col("salary_band").isin("High", "Executive")
        & (F.col("years_exp") < 3)
        & (F.col("perf_tier") == "Develop")
    )
    risk_stats = staff.groupBy("dept").agg(
        F.count_if(is_at_risk).alias("at_risk_count"),
        F.avg(F.when(is_at_risk, F.col("salary"))).alias("at_risk_avg_salary"),
    )

    # Quartiles use the nearest rank, rounding half up, with no interpolation.
    quartiles = []
    for name, quantile in (("q1_exp", 0.25), ("median_exp", 0.5), ("q3_exp", 0.75)):
        rank = F.floor((F.col("size") - 1) * quantile + 0.5)
        quartiles.append(
            F.min(F.when(F.col("through") > rank, F.col("value"))).alias(name)
        )
    experience = (
        cumulative_value_counts(staff, ["dept"], "years_exp")
        .groupBy("dept")
        .agg(*quartiles)
    )
    return risk_stats.join(experience, "dept", "left")


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid employees in the cleaned staff table."""
    raw = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    sort_keys = [F.desc("salary"), "emp_id"]
    highest_paid = enrich_staff(raw).orderBy(*sort_keys).limit(NUM_TOP_EARNERS)
    # An unpartitioned window is safe here because the input is limited to ten rows.
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("place")
    return highest_paid.select(
        rank, "emp_id", "dept", "salary", "years_exp", "perf_tier"
    )


def look_up_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per employee and self-join to add the manager's name."""
    raw = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    row_number = F.row_number().over(Window.partitionBy("emp_id").orderBy("row_no"))
    staff = stage_if_large(
        raw.withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
        .select("emp_id", "name", "mgr_id")
    )
    managers = staff.select(
        F.col("emp_id").alias("mgr_id"),
        F.col("name").alias("manager_name"),
        F.lit(True).alias("manager_found"),
    )
    staff, managers = salt_hot_keys(staff, managers, ["mgr_id"])
    return (
        staff.join(managers, ["mgr_id", "salt"], "left")
        .select("emp_id", "name", "mgr_id", "manager_name", "manager_found")
        .fillna({"manager_found": False})
    )


def summarize_filtered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise highly paid US staff directly from the CSV export, using predicate pushdown."""
    export_path = f"{create_scratch_dir(spark)}/employees.csv"
    staff = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    repartition_across_cores(staff, "row_no").write.options(**CSV_WRITE_OPTIONS).csv(
        export_path
    )

    raw = spark.read.options(**CSV_READ_OPTIONS).csv(
        export_path, EMPLOYEES, multiLine=has_quoted_line_breaks(spark, export_path)
    )
    years = F.when(F.col("years_exp") < 1, 1).otherwise(F.col("years_exp"))
    return (
        raw.filter((F.col("country") == "US") & (F.col("salary") > 80_000))
        .groupBy("dept")
        .agg(
            F.count("*").alias("headcount"),
            (F.avg("salary") / 1000).alias("avg_salary_k"),
            F.avg(F.col("salary") / years).alias("avg_efficiency"),
        )
    )


def compare_inferred_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the inferred schema of the CSV export with the declared schema.

    Returns one row per column with the declared type, the types inferred from all rows and from
    a 10% sample, and the null count when read with the schema inferred from all rows.
    """
    export_path = f"{create_scratch_dir(spark)}/employees.csv"
    staff = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    repartition_across_cores(staff, "row_no").write.options(**CSV_WRITE_OPTIONS).csv(
        export_path
    )

    multi_line = has_quoted_line_breaks(spark, export_path)
    options = CSV_READ_OPTIONS | {"multiLine": multi_line, "inferSchema": True}
    inferred_from_all = spark.read.options(**options).csv(export_path)
    inferred_from_sample = spark.read.options(**options).csv(
        export_path, samplingRatio=INFERENCE_SAMPLING_RATIO
    )
    inferred_types = dict(inferred_from_all.dtypes)
    sampled_types = dict(inferred_from_sample.dtypes)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(declared_type).alias("declared_type"),
            F.lit(inferred_types[name]).alias("inferred_type"),
            F.lit(sampled_types[name]).alias("sampled_type"),
            F.count_if(F.isnull(name)).alias("nulls"),
        )
        for name, declared_type in staff.dtypes
    ]
    return inferred_from_all.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine chunks of JSON objects into JSON arrays, since Spark only writes JSON Lines."""
    while chunk := list(islice(batches, _ARROW_BATCHES_PER_JSON_FILE)):
        json_objects = ",\n".join(
            text for batch in chunk for text in batch[0].to_pylist()
        )
        yield pa.record_batch({"value": [f"[{json_objects}]"]})


def check_format_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staff table in every format, read it back, and compare it row by row."""
    output_dir = resolve_output_dir(spark, output_dir, *FILE_FORMATS)
    staff = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    staff = repartition_across_cores(staff, "row_no")

    def check_format(file_format: str) -> pa.Table:
        path = f"{output_dir}/{file_format}"
        if file_format == "csv":
            staff.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
            reloaded = spark.read.options(**CSV_READ_OPTIONS).csv(
                path, EMPLOYEES, multiLine=True
            )
        elif file_format == "json":
            json_objects = staff.select(F.to_json(F.struct("*")))
            json_arrays = json_objects.mapInArrow(_to_json_arrays, "value string")
            json_arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(
                path
            )
            reloaded = spark.read.json(path, EMPLOYEES, multiLine=True, mode="FAILFAST")
        elif file_format == "ndjson":
            staff.write.mode("overwrite").json(path)
            reloaded = spark.read.json(path, EMPLOYEES, mode="FAILFAST")
        else:
            codec = file_format.removeprefix("parquet_")
            staff.write.mode("overwrite").parquet(path, compression=codec)
            reloaded = spark.read.parquet(path)
            if reloaded.dtypes != staff.dtypes:
                raise TypeError(f"{path} holds {reloaded.dtypes}, not {staff.dtypes}.")

        # Counting each distinct row on both sides takes one shuffle; `exceptAll` would take two.
        source_count = F.col("in_source")
        reloaded_count = F.col("in_copy")
        row_counts = (
            staff.withColumn("is_copy", F.lit(False))
            .unionByName(reloaded.withColumn("is_copy", F.lit(True)))
            .groupBy(*staff.columns)
            .agg(
                F.count_if(~F.col("is_copy")).alias("in_source"),
                F.count_if(F.col("is_copy")).alias("in_copy"),
            )
        )
        metrics = row_counts.agg(
            F.lit(file_format).alias("file_format"),
            F.sum(F.greatest(source_count - reloaded_count, F.lit(0))).alias(
                "lost_rows"
            ),
            F.sum(F.greatest(reloaded_count - source_count, F.lit(0))).alias(
                "extra_rows"
            ),
            F.sum(reloaded_count).alias("row_count"),
            F.sum(F.when(F.col("name").isNull(), reloaded_count)).alias("null_names"),
            F.sum(F.when(F.col("active"), reloaded_count)).alias("active_rows"),
            F.sum(F.char_length("name") * reloaded_count).alias("name_chars"),
            F.sum(F.col("salary") * reloaded_count).alias("salary_sum"),
            F.max(F.when(reloaded_count > 0, F.col("hire_date"))).alias("last_hire"),
        )
        file_bytes = spark.read.format("binaryFile").load(path).agg(F.sum("length"))
        return (
            metrics.withColumn("total_bytes", file_bytes.scalar()).fillna(0).toArrow()
        )

    results = run_concurrently(
        spark, [partial(check_format, name) for name in FILE_FORMATS]
    )
    return spark.createDataFrame(pa.concat_tables(results))


def pivot_measures(
    long_df: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot `amount` into one column per `measure`; the job fails if an ID repeats a measure."""
    agg_exprs = []
    for measure in measures:
        is_measure = F.col("measure") == measure
        error_msg = F.concat(
            F.lit(f"Cannot widen: '{measure}' occurs more than once for "),
            F.to_json(F.struct(*id_cols)),
        )
        amount = F.max(F.when(is_measure, F.col("amount")))
        validated = F.when(
            F.count_if(is_measure) > 1, F.raise_error(error_msg)
        ).otherwise(amount)
        agg_exprs.append(validated.alias(measure))
    return long_df.groupBy(*id_cols).agg(*agg_exprs)


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the staff measures to long format, verifying that pivoting restores the source."""
    staff = spark.read.schema(EMPLOYEES).parquet(f"{data_dir}/employees.parquet")
    id_cols = ["row_no", "emp_id"]
    amounts = [
        F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
        for name in MEASURES
    ]
    wide_df = staff.select(*id_cols, *amounts)
    long_df = wide_df.unpivot(id_cols, list(MEASURES), "measure", "amount")

    # Both tables have one row per ID, so they are equal if every row occurs twice in the union.
    combined = wide_df.unionByName(pivot_measures(long_df, id_cols, MEASURES))
    if (
        not combined.groupBy(*wide_df.columns)
        .count()
        .filter(F.col("count") != 2)
        .isEmpty()
    ):
        raise RuntimeError("Widening the long table did not restore the staff table.")
    return long_df
