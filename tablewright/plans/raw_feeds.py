"""Ingestion of raw text feeds: CSV and JSON Lines sign-up files, and application logs.

Missing or malformed fields become null, and a bad line never fails a job. Each `run_` job reads
files from a landing directory and has a wrapper that first restores those files from the lines
archived in the `raw_lines` table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.json_records import DECIMAL_NUMBER_PATTERN, parse_json_object
from tablewright.operators.ordered import with_ordered_windows, position
from tablewright.operators.parallelism import run_concurrently, repartition_across_cores
from tablewright.sources.folders import (
    find_paths,
    resolve_output_dir,
    create_scratch_dir,
)
from tablewright.sources.schemas import RAW_LINES

CSV_COLUMNS = ["user_id", "signup_date", "age", "city", "income", "is_paid"]
CSV_HEADER = ",".join(CSV_COLUMNS)
NULL_TOKENS = ["", "N/A"]

# Read all fields as strings. The corrupt record column `misfit` holds lines with a bad field count.
CSV_TEXT_SCHEMA = ", ".join(f"{name} string" for name in [*CSV_COLUMNS, "misfit"])
CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}

# Supported sign-up date formats, mapping each Spark datetime pattern to a regex that detects it.
DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": r"\A\d{4}-\d\d-\d\d\z",
    "yyyy/MM/dd": r"\A\d{4}/\d\d/\d\d\z",
    "dd MMM yyyy": r"\A\d\d [A-Za-z]{3} \d{4}\z",
    "dd/MM/yyyy": r"\A\d\d/\d\d/\d{4}\z",
    "yyyy-MM-dd HH:mm:ss": r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}
INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"

# Regexes for a log line's leading timestamp and for its other fields (each in capture group 1).
LOG_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
LOG_FIELD_PATTERNS = {
    "level": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d ([\p{L}\p{Nd}_]+)",
    "user_name": r"user=([\p{L}\p{Nd}_]+)",
    "action": r"action=([\p{L}\p{Nd}_]+)",
    "duration_ms": r"duration_ms=(\d+)",
}

# Number of rows a typical CSV reader samples for schema inference.
INFERENCE_SAMPLE_ROWS = 200
MAX_LINES_PER_PART = 1_000_000


def restore_files(
    archive: DataFrame,
    feed: str,
    landing_dir: str,
    part_lines: int = MAX_LINES_PER_PART,
) -> None:
    """Restore a feed's archived files in line order, split into parts small enough for one task.

    The output is written to `<landing_dir>/<feed>`, partitioned by file name and part number.
    Every part of a CSV file begins with the header.
    """
    lines = archive.filter(F.col("feed") == feed).select("file_name", "line_id", "line")
    row_index, line = F.col("row"), F.col("line")
    needs_header = (
        (row_index > 0) & (row_index % part_lines == 0) & F.lit(feed == "users_csv")
    )
    output_line = F.when(
        needs_header, F.concat(F.lit(f"{CSV_HEADER}\n"), line)
    ).otherwise(line)
    (
        with_ordered_windows(lines, ["file_name"], ["line_id"], row=position())
        .withColumn("part", F.floor(row_index / part_lines))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "row")
        .select("file_name", "part", output_line)
        .write.partitionBy("file_name", "part")
        .text(f"{landing_dir}/{feed}")
    )


def parse_csv_users(lines: DataFrame) -> DataFrame:
    """Parse each data `line` of the CSV feed into typed columns and an `is_bad` flag.

    A line is bad if it has the wrong number of fields or an unparseable field. Spark's CSV reader
    is not enough here because it supports only one null token and one date format.
    """
    fields = F.col("fields")
    raw_cols = {
        name: F.when(~fields[name].isin(NULL_TOKENS), fields[name])
        for name in CSV_COLUMNS
    }
    # Try only the format whose regex matches, because each failed parse throws a costly exception.
    date_candidates = [
        F.try_to_date(
            F.when(raw_cols["signup_date"].rlike(regex), raw_cols["signup_date"]), fmt
        )
        for fmt, regex in DATE_FORMAT_PATTERNS.items()
    ]
    typed_cols = {
        "user_id": raw_cols["user_id"],
        "signup_date": F.coalesce(*date_candidates),
        "age": F.when(raw_cols["age"].rlike(INTEGER_PATTERN), raw_cols["age"]).try_cast(
            "int"
        ),
        "city": raw_cols["city"],
        "income": F.when(
            raw_cols["income"].rlike(DECIMAL_NUMBER_PATTERN), raw_cols["income"]
        ).try_cast("double"),
        "is_paid": F.when(
            raw_cols["is_paid"].rlike(INTEGER_PATTERN), raw_cols["is_paid"]
        ).try_cast("int"),
    }
    is_bad = fields.misfit.isNotNull()
    for name in CSV_COLUMNS:
        is_bad |= raw_cols[name].isNotNull() & F.col(name).isNull()
    return (
        lines.filter(~F.col("line").isin("", CSV_HEADER))
        .withColumn("fields", F.from_csv("line", CSV_TEXT_SCHEMA, CSV_OPTIONS))
        .withColumns(typed_cols)
        .select("line", *CSV_COLUMNS, is_bad.alias("is_bad"))
    )


def run_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files in `<input_dir>/users_csv` into a typed Parquet table.

    Malformed rows are kept and flagged with `is_bad`; their raw lines are written to `quarantine`.
    """
    if not find_paths(spark, f"{input_dir}/users_csv"):
        raise FileNotFoundError(
            f"Put the sign-up files into {input_dir}/users_csv first."
        )
    output_dir = resolve_output_dir(spark, output_dir, "users", "quarantine", "summary")

    # Materialise the parsed lines, since parsing is expensive and three outputs depend on it.
    parsed_path = f"{create_scratch_dir(spark)}/parsed"
    lines = spark.read.text(f"{input_dir}/users_csv", recursiveFileLookup=True).toDF(
        "line"
    )
    parsed = parse_csv_users(lines)
    parsed.write.parquet(parsed_path)
    parsed = spark.read.schema(parsed.schema).parquet(parsed_path)

    users = parsed.drop("line")
    bad_lines = parsed.filter(F.col("is_bad")).select("line")
    column_stats = [
        F.struct(
            F.lit(dtype).alias("type"), F.count_if(F.isnull(name)).alias("nulls")
        ).alias(name)
        for name, dtype in users.dtypes
    ]
    summary = users.agg(
        F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("distinct_user_ids"),
        F.struct(*column_stats).alias("columns"),
    )
    writes = [
        lambda: users.write.mode("overwrite").parquet(f"{output_dir}/users"),
        lambda: bad_lines.write.mode("overwrite").text(f"{output_dir}/quarantine"),
        lambda: summary.write.mode("overwrite").json(f"{output_dir}/summary"),
    ]
    run_concurrently(spark, writes)

    stored = spark.read.parquet(f"{output_dir}/users")
    if stored.dtypes != users.dtypes:
        raise TypeError(
            f"{output_dir}/users holds {stored.dtypes}, not {users.dtypes}."
        )
    return stored


def ingest_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the CSV sign-up files from their archived lines and ingest them."""
    landing_dir = create_scratch_dir(spark)
    archive = spark.read.schema(RAW_LINES).parquet(f"{data_dir}/raw_lines.parquet")
    restore_files(archive, "users_csv", landing_dir)
    return run_csv_ingest(spark, landing_dir, output_dir)


def run_feed_union(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the `users_csv` and `users_json` feeds in `input_dir` into one JSON Lines table.

    JSON fields of the wrong type become null. Lines that are not JSON objects go to `quarantine`.
    """
    for feed in ("users_csv", "users_json"):
        if not find_paths(spark, f"{input_dir}/{feed}"):
            raise FileNotFoundError(
                f"Put the sign-up files into {input_dir}/{feed} first."
            )
    output_dir = resolve_output_dir(spark, output_dir, "users", "quarantine")

    csv_lines = spark.read.text(
        f"{input_dir}/users_csv", recursiveFileLookup=True
    ).toDF("line")
    csv_users = parse_csv_users(csv_lines).select(
        F.lit("csv").alias("source"), *CSV_COLUMNS
    )

    field_names = ["user_id", "age", "city", "income", "active"]
    json_lines = spark.read.text(
        f"{input_dir}/users_json", recursiveFileLookup=True
    ).toDF("line")
    json_lines = json_lines.withColumn("record", parse_json_object("line", field_names))
    record = F.col("record")
    field_types = {name: F.schema_of_variant(record[name]) for name in field_names}
    income_is_number = field_types["income"].rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    json_users = json_lines.filter(record.isNotNull()).select(
        F.lit("json").alias("source"),
        F.when(field_types["user_id"] == "STRING", record.user_id)
        .cast("string")
        .alias("user_id"),
        F.when(field_types["age"] == "BIGINT", record.age).try_cast("int").alias("age"),
        F.when(field_types["city"] == "STRING", record.city)
        .cast("string")
        .alias("city"),
        F.when(income_is_number, record.income).try_cast("double").alias("income"),
        F.when(field_types["active"] == "BOOLEAN", record.active)
        .cast("boolean")
        .alias("active"),
    )
    users = csv_users.unionByName(json_users, allowMissingColumns=True)
    bad_lines = json_lines.filter(record.isNull() & (F.col("line") != "")).select(
        "line"
    )

    writes = [
        lambda: users.write.mode("overwrite").json(
            f"{output_dir}/users", ignoreNullFields=False
        ),
        lambda: bad_lines.write.mode("overwrite").text(f"{output_dir}/quarantine"),
    ]
    run_concurrently(spark, writes)
    return spark.read.schema(users.schema).json(f"{output_dir}/users")


def union_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore both sign-up feeds from their archived lines and union them."""
    landing_dir = create_scratch_dir(spark)
    archive = spark.read.schema(RAW_LINES).parquet(f"{data_dir}/raw_lines.parquet")
    for feed in ("users_csv", "users_json"):
        restore_files(archive, feed, landing_dir)
    return run_feed_union(spark, landing_dir, output_dir)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all rows and, for comparison, from its first rows."""
    archive = spark.read.schema(RAW_LINES).parquet(f"{data_dir}/raw_lines.parquet")
    lines = archive.filter(
        (F.col("feed") == "users_csv") & ~F.col("line").isin("", CSV_HEADER)
    )

    # Union the sample in as a second copy of the first lines. Spark can then also apply the limit
    # before the shuffle, which it could not do if all lines were numbered.
    line_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("line_id")
    )
    sample_lines = (
        lines.withColumn("line_number", line_number)
        .filter(F.col("line_number") <= INFERENCE_SAMPLE_ROWS)
        .select("file_name", "line", F.lit(False).alias("in_whole_file"))
    )
    all_lines = lines.select("file_name", "line", F.lit(True).alias("in_whole_file"))

    text = F.trim("text")
    parsed_date = F.try_to_date(
        F.when(text.rlike(DATE_FORMAT_PATTERNS["yyyy-MM-dd"]), text), "yyyy-MM-dd"
    )
    cells = (
        all_lines.unionByName(sample_lines)
        .withColumn("fields", F.from_csv("line", CSV_TEXT_SCHEMA, CSV_OPTIONS))
        .select("file_name", "in_whole_file", "fields.*")
        .unpivot(["file_name", "in_whole_file"], CSV_COLUMNS, "column_name", "text")
        .withColumn(
            "kind",
            F.when(text.isNull() | text.isin(NULL_TOKENS), None)
            .when(text.rlike(r"\A[+-]?[0-9]+\z"), "bigint")
            .when(text.rlike(r"\A[+-]?[0-9]+\.[0-9]+\z"), "double")
            .when(parsed_date.isNotNull(), "date")
            .otherwise("string"),
        )
    )

    cell_type = F.col("kind")
    in_whole_file = F.col("in_whole_file")

    def infer_narrowest_type(row_filter: Column) -> Column:
        return (
            F.when(F.bool_and(F.when(row_filter, cell_type == "bigint")), "bigint")
            .when(
                F.bool_and(F.when(row_filter, cell_type.isin("bigint", "double"))),
                "double",
            )
            .when(F.bool_and(F.when(row_filter, cell_type == "date")), "date")
            .otherwise("string")
        )

    return cells.groupBy("file_name", "column_name").agg(
        F.count_if(in_whole_file & cell_type.isNotNull()).alias("n_values"),
        F.count_if(in_whole_file & (cell_type == "bigint")).alias("n_integer"),
        F.count_if(in_whole_file & cell_type.isin("bigint", "double")).alias(
            "n_number"
        ),
        F.count_if(in_whole_file & (cell_type == "date")).alias("n_date"),
        infer_narrowest_type(in_whole_file).alias("inferred_type"),
        infer_narrowest_type(~in_whole_file).alias("head_type"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with its timestamp, level, user, action and duration, each null if missing."""
    logged_at = F.regexp_substr("line", F.lit(LOG_TIMESTAMP_PATTERN)).try_cast(
        "timestamp_ntz"
    )
    fields = {
        name: F.nullif(F.regexp_extract("line", pattern, 1), F.lit(""))
        for name, pattern in LOG_FIELD_PATTERNS.items()
    }
    fields["duration_ms"] = fields["duration_ms"].try_cast("bigint")
    return lines.withColumn("logged_at", logged_at).withColumns(fields).drop("line")


def ingest_app_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived application log into a typed table with one row per line."""
    output_dir = resolve_output_dir(spark, output_dir, "parsed_log")
    archive = spark.read.schema(RAW_LINES).parquet(f"{data_dir}/raw_lines.parquet")
    lines = archive.filter(F.col("feed") == "app_log").select(
        "line_id", "file_name", "line"
    )
    parsed = parse_log_lines(repartition_across_cores(lines, "line_id"))
    parsed.write.mode("overwrite").parquet(f"{output_dir}/parsed_log")
    return spark.read.schema(parsed.schema).parquet(f"{output_dir}/parsed_log")


def run_user_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the log files in `<input_dir>/app_log` into a table and summarise it per user."""
    if not find_paths(spark, f"{input_dir}/app_log"):
        raise FileNotFoundError(f"Put the log files into {input_dir}/app_log first.")
    output_dir = resolve_output_dir(spark, output_dir, "parsed_log")
    lines = spark.read.text(f"{input_dir}/app_log", recursiveFileLookup=True).toDF(
        "line"
    )
    parsed = parse_log_lines(lines)
    parsed.write.mode("overwrite").parquet(f"{output_dir}/parsed_log")

    return (
        spark.read.schema(parsed.schema)
        .parquet(f"{output_dir}/parsed_log")
        .filter(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.count("*").alias("n_events"),
            F.avg("duration_ms").alias("avg_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def summarize_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived log lines to text files and summarise each user's activity."""
    landing_dir = create_scratch_dir(spark)
    archive = spark.read.schema(RAW_LINES).parquet(f"{data_dir}/raw_lines.parquet")
    # Log lines are independent and have no header, so file boundaries need not be preserved.
    lines = repartition_across_cores(
        archive.filter(F.col("feed") == "app_log"), "line_id"
    )
    lines.select("line").write.text(f"{landing_dir}/app_log")
    return run_user_summary(spark, landing_dir, output_dir)
