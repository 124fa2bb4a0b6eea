"""Training run reports and the model registry, both derived from a tracking event log.

Conflicts are resolved by last-write-wins, ordered by fields in the events themselves. Duplicate
and out-of-order events therefore do not affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.parallelism import salt_hot_keys, stage_if_large
from tablewright.sources.folders import resolve_output_dir
from tablewright.sources.schemas import TRACKING_EVENTS
from tablewright.sources.stores import TrackedRun, UpsertTable

RUNS_PER_EXPERIMENT = 5
REPORTED_METRICS = ("accuracy", "auc", "f1_macro")
REPORTED_PARAMS = ("model", "n_estimators", "max_depth")

VERSION_KEY = ["model_name", "version"]
VERSIONS_SCHEMA = """
    model_name string, version int, run_id string, stage string, aliases array<string>,
    is_latest boolean"""


def build_run_table(
    events: DataFrame, metrics: Sequence[str], params: Sequence[str]
) -> DataFrame:
    """Pivot events to one row per run with `started_at`, `status` and the given metrics and params.

    Metrics take the value at the highest step; status and params take the latest logged value.
    """
    kind, name = F.col("kind"), F.col("name")
    by_time = F.struct("logged_at", "event_id", "text_value")
    by_step = F.struct("step", "logged_at", "event_id", "num_value")
    agg_exprs = [F.max(F.when(kind == "status", by_time)).text_value.alias("status")]
    for metric in metrics:
        latest_event = F.max(F.when((kind == "metric") & (name == metric), by_step))
        agg_exprs.append(F.nanvl(latest_event.num_value, F.lit(None)).alias(metric))
    for param in params:
        latest_event = F.max(F.when((kind == "param") & (name == param), by_time))
        agg_exprs.append(latest_event.text_value.alias(param))
    started_at = F.min("logged_at").alias("started_at")
    return events.groupBy("experiment", "run_id").agg(started_at, *agg_exprs)


def build_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top runs by accuracy, with their hyperparameters."""
    events = spark.read.schema(TRACKING_EVENTS).parquet(
        f"{data_dir}/tracking_events.parquet"
    )
    metrics = ["accuracy", "f1_macro"]
    params = ["n_estimators", "max_depth"]
    sort_order = [F.desc_nulls_last("accuracy"), F.desc("started_at"), "run_id"]
    # Spark also applies the rank limit before the shuffle, so large experiments do not cause skew.
    rank = F.row_number().over(Window.partitionBy("experiment").orderBy(*sort_order))
    return (
        build_run_table(events, metrics, params)
        .select(
            "experiment", rank.alias("place"), "run_id", "started_at", *metrics, *params
        )
        .filter(F.col("place") <= RUNS_PER_EXPERIMENT)
    )


def reproducibility_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each experiment's latest runs, and log them as a Markdown artifact of a new run.

    The report grows with the number of experiments, so it is written as a directory of part
    files to be read in filename order.
    """
    output_dir = resolve_output_dir(spark, output_dir, "latest_runs")
    events = spark.read.schema(TRACKING_EVENTS).parquet(
        f"{data_dir}/tracking_events.parquet"
    )

    report_cols = [
        "run_id",
        "started_at",
        "status",
        *REPORTED_METRICS,
        *REPORTED_PARAMS,
    ]
    recency_window = Window.partitionBy("experiment").orderBy(
        F.desc("started_at"), "run_id"
    )
    latest_runs = (
        build_run_table(events, REPORTED_METRICS, REPORTED_PARAMS)
        .select(
            "experiment",
            F.row_number().over(recency_window).alias("place"),
            *report_cols,
        )
        .filter(F.col("place") <= RUNS_PER_EXPERIMENT)
    )
    latest_runs.write.mode("overwrite").parquet(f"{output_dir}/latest_runs")
    saved_runs = spark.read.schema(latest_runs.schema).parquet(
        f"{output_dir}/latest_runs"
    )

    # Replace line breaks and escape pipes and backslashes to keep the Markdown table valid.
    cells = F.transform(
        F.array(*[F.col(name).cast("string") for name in report_cols]),
        lambda text: F.regexp_replace(
            F.translate(text, "\r\n", "  "), r"[|\\]", r"\\$0"
        ),
    )
    line = F.format_string("| %s |", F.array_join(cells, " | ", "")).alias("line")
    header = F.lit(f"| {' | '.join(report_cols)} |\n|{' --- |' * len(report_cols)}")
    sections = (
        saved_runs.groupBy("experiment")
        .agg(F.sort_array(F.collect_list(F.struct("place", line))).alias("runs"))
        .withColumn("table", F.array_join("runs.line", "\n"))
        .orderBy("experiment")
        .select(F.format_string("## %s\n\n%s\n%s\n", "experiment", header, "table"))
    )
    with TrackedRun(spark, f"{output_dir}/run_store", "reproducibility_report") as run:
        with run.artifact("report.md") as path:
            sections.write.text(path)
    return saved_runs


def merge_into_registry(
    spark: SparkSession, events: DataFrame, registry_dir: str
) -> DataFrame:
    """Upsert tracking events into the registry at `registry_dir`, and return all model versions.

    For each version, the registry retains the earliest registration and the latest event for
    every stage and alias ever assigned to it. This is enough history to handle late-arriving
    events. Only models referenced by the events are rewritten. Concurrent merges are not
    supported; after a failure, retry with the same events.
    """
    kind, value = F.col("kind"), F.col("value")
    is_registration = (kind == "register") & F.col("version").isNotNull()
    is_assignment = kind.isin("stage", "alias") & F.col("text_value").isNotNull()
    incoming = events.filter(is_registration | is_assignment).select(
        F.col("name").alias("model_name"),
        "version",
        "kind",
        F.when(kind == "register", "").otherwise(F.col("text_value")).alias("value"),
        F.struct("logged_at", "event_id", "run_id").alias("event"),
    )

    decision_key = [*VERSION_KEY, "kind", "value"]
    decision_table = UpsertTable(
        spark, f"{registry_dir}/decisions", incoming.schema, decision_key
    )
    version_table = UpsertTable(
        spark, f"{registry_dir}/versions", VERSIONS_SCHEMA, VERSION_KEY
    )
    batch_id = max(decision_table.batches(), default=-1) + 1

    affected_models = stage_if_large(incoming.select("model_name").distinct())
    existing, affected_models = salt_hot_keys(
        decision_table.current_rows(), affected_models, ["model_name"]
    )
    merged = (
        existing.join(affected_models, ["model_name", "salt"], "left_semi")
        .drop("salt")
        .unionByName(incoming)
        .groupBy(*decision_key)
        .agg(
            F.when(kind == "register", F.min("event"))
            .otherwise(F.max("event"))
            .alias("event")
        )
    )
    decision_table.upsert(merged, batch_id)
    decisions = spark.read.schema(merged.schema).parquet(
        decision_table.batches()[batch_id]
    )

    event = F.col("event")
    versions = stage_if_large(
        decisions.groupBy(*VERSION_KEY)
        .agg(
            F.max(F.when(kind == "register", event.run_id)).alias("run_id"),
            F.max_by(value, F.when(kind == "stage", event)).alias("last_stage"),
            F.max(F.when((kind == "stage") & (value == "Production"), event)).alias(
                "promoted"
            ),
        )
        .filter(F.col("run_id").isNotNull())
    )
    models = stage_if_large(
        versions.groupBy("model_name").agg(
            F.max("version").alias("latest_version"),
            F.max("promoted").alias("last_promotion"),
        )
    )
    # Resolve each alias to the registered version it was most recently assigned to.
    aliases = (
        decisions.filter(kind == "alias")
        .join(versions, VERSION_KEY, "left_semi")
        .groupBy("model_name", "value")
        .agg(F.max_by("version", "event").alias("version"))
        .groupBy(*VERSION_KEY)
        .agg(F.sort_array(F.collect_list("value")).alias("aliases"))
    )

    # Archive a Production version if another version of the model was promoted after it.
    is_superseded = F.col("promoted") < F.col("last_promotion")
    stage_override = F.when(
        (F.col("last_stage") == "Production") & is_superseded, "Archived"
    )
    with_aliases = versions.join(aliases, VERSION_KEY, "left")
    with_aliases, models = salt_hot_keys(
        with_aliases, models, ["model_name"], sample_from=versions
    )
    updated_versions = with_aliases.join(models, ["model_name", "salt"]).select(
        *VERSION_KEY,
        "run_id",
        F.coalesce(stage_override, "last_stage", F.lit("None")).alias("stage"),
        F.coalesce("aliases", F.array()).alias("aliases"),
        (F.col("version") == F.col("latest_version")).alias("is_latest"),
    )
    version_table.upsert(updated_versions, batch_id)
    return version_table.current_rows()


def update_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the tracking events into the registry stored in `output_dir`, and return its versions.

    Stage and alias events for unregistered versions are written to `unregistered_events`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "unregistered_events")
    events = spark.read.schema(TRACKING_EVENTS).parquet(
        f"{data_dir}/tracking_events.parquet"
    )
    versions = merge_into_registry(spark, events, f"{output_dir}/registry")

    assignments = events.filter(F.col("kind").isin("stage", "alias")).select(
        F.col("name").alias("model_name"),
        "version",
        "kind",
        "text_value",
        "logged_at",
        "event_id",
    )
    assignments, registered = salt_hot_keys(
        assignments, versions.select(*VERSION_KEY), VERSION_KEY
    )
    unmatched = (
        assignments.join(registered, [*VERSION_KEY, "salt"], "left_anti")
        .drop("salt")
        .distinct()
    )
    unmatched.write.mode("overwrite").json(f"{output_dir}/unregistered_events")
    return versions
