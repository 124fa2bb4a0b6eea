"""Command-line interface: run a job on an input directory and write to an output directory."""

import argparse
import ast
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import (
    credit_risk,
    image_analysis,
    image_models,
    loan_exploration,
    loan_grades,
    model_evaluation,
    price_series,
    raw_feeds,
    retrieval,
    review_generation,
    review_texts,
    run_tracking,
    salaries,
    sales,
    service_requests,
    workforce,
)
from tablewright.sources.folders import resolve_output_dir
from tablewright.streaming import credit_service, expiring

Job = Callable[..., DataFrame]

RESULT_DIR = "job_result"

COMMANDS: dict[str, Job] = {
    "sales-report": sales.run_sales_report,
    "workforce-report": workforce.run_workforce_report,
    "treat-outliers": salaries.treat_outliers,
    "ingest-users": raw_feeds.run_csv_ingest,
    "stack-user-feeds": raw_feeds.run_feed_union,
    "log-summary": raw_feeds.run_user_summary,
    "explore-loans": loan_exploration.build_eda_report,
    "credit-prepare": credit_risk.prepare_features,
    "credit-train": credit_risk.train_on_processed,
    "credit-score": credit_risk.score_with_saved_model,
    "credit-tracked-run": credit_risk.tracked_run,
    "credit-publish": credit_service.publish_model,
    "credit-serve": credit_service.serve_requests,
    "close-days": expiring.close_days,
    "archive-requests": expiring.archive_requests,
    "grade-release": loan_grades.release_best_model,
    "grade-loans": loan_grades.grade_with_champion,
    "score-purchases": service_requests.run_batch_scoring,
    "evaluate-binary": model_evaluation.run_binary_report,
    "evaluate-multiclass": model_evaluation.build_multiclass_report,
    "run-report": run_tracking.reproducibility_report,
    "update-registry": run_tracking.update_registry,
    "encode-reviews": review_texts.build_encoded_dataset,
    "review-sentiment": review_texts.run_sentiment_classifier,
    "review-language": review_generation.train_character_model,
    "classify-images": image_analysis.label_classifier,
    "embed-pairs": image_models.dual_encoder,
    "encode-images": image_models.latent_reconstruction,
    "retrieval-recall": retrieval.build_recall_report,
    "forecast-prices": price_series.forecast_prices,
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk instead of the heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single job can exceed Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _resolve_job(name: str) -> Job:
    if name in COMMANDS:
        return COMMANDS[name]
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"tablewright.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job named {name}") from None


def _parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict:
    """Parse `name=value` pairs: as strings for string parameters, otherwise as Python literals."""
    parameters = inspect.signature(job).parameters
    kwargs = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        default = parameters[name].default if name in parameters else None
        if type(default) not in (str, int, float, tuple):
            raise ValueError(
                f"The job has no text, number or list parameter named {name}."
            )
        try:
            kwargs[name] = (
                value if isinstance(default, str) else ast.literal_eval(value)
            )
        except (SyntaxError, ValueError):
            raise ValueError(f"{name} must be written like {default!r}.") from None
    return kwargs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line and return the exit code."""
    help_lines = [
        f"  {name:20} {job.__doc__.splitlines()[0]}" for name, job in COMMANDS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="tablewright",
        description=f"Run a job. The table that it returns is stored as <output>/{RESULT_DIR}.",
        epilog="\n".join(["commands:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        type=_resolve_job,
        help="a command, or a job's path such as plans.sales.kpi_breakdown",
    )
    parser.add_argument("--input", required=True, help="the folder that the job reads")
    parser.add_argument(
        "--output", required=True, help="the folder for the job's outputs"
    )
    parser.add_argument(
        "--where", help="keep only the result rows that meet this SQL condition"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a job's parameter",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tablewright").config(map=SESSION_SETTINGS)
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()

    accepts_output_dir = "output_dir" in inspect.signature(args.job).parameters
    try:
        output_dir = resolve_output_dir(spark, args.output, RESULT_DIR)
        job_dirs = [args.input, output_dir] if accepts_output_dir else [args.input]
        result = args.job(spark, *job_dirs, **_parse_job_arguments(args.job, args.set))
        if args.where:
            result = result.filter(args.where)
    except (FileNotFoundError, FileExistsError, ValueError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    result.write.mode("overwrite").parquet(f"{output_dir}/{RESULT_DIR}")
    spark.read.parquet(f"{output_dir}/{RESULT_DIR}").show(truncate=40)
    return 0


if __name__ == "__main__":
    sys.exit(main())
