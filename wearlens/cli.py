"""Command-line interface. Exits with status 1 on invalid input, and with a traceback on any other error."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wearlens import model_run
from wearlens.catalog import jobs
from wearlens.errors import InputError
from wearlens.models.training import ForestSettings
from wearlens.runtime import build_session
from wearlens.sources.export_folder import validate_export_folder
from wearlens.sources.outputs import save_table
from wearlens.sources.run_folder import RunFolder
from wearlens.streaming.runner import TriggerSettings

log = logging.getLogger(__name__)

# Job-specific CLI flags, keyed by job parameter name.
_JOB_OPTIONS = {
    "pace": "--every",
    "baseline_end": "--baseline-end",
    "as_of": "--as-of",
    "model_dir": "--model",
    "features_dir": "--features",
    "max_train_rows": "--max-train-rows",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearlens", description="Machine-health analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all jobs")

    run = commands.add_parser(
        "run", help="go from sensor CSV files to an audited model and its report"
    )
    run.add_argument("input_dir", help="folder of sensor CSV files, or one such file")
    run.add_argument(
        "output_dir", help="folder for the model, its artifacts and the report"
    )
    run.set_defaults(action=_run_from_files)

    predict = commands.add_parser(
        "predict", help="go from sensor CSV files to predictions by a saved model"
    )
    predict.add_argument("model_dir", help="output folder of a training run")
    predict.add_argument(
        "input_dir", help="folder of sensor CSV files, or one such file"
    )
    predict.add_argument(
        "output_dir", help="folder for the predictions and the quarantine"
    )
    predict.set_defaults(action=_predict)

    report = commands.add_parser(
        "report", help="build a run's compliance report from its artifacts"
    )
    report.add_argument("run_dir", help="output folder of an earlier run")
    report.set_defaults(action=_report)

    job = commands.add_parser("job", help="run one job over the input tables")
    job.add_argument(
        "name", choices=sorted(jobs()), metavar="name", help="see the list command"
    )
    job.add_argument("data_dir", help="folder of the input tables")
    job.add_argument(
        "output_dir",
        nargs="?",
        help="folder for the job's tables, files and checkpoint",
    )
    job.add_argument(
        "--every",
        dest="pace",
        type=TriggerSettings,
        help="keep a stream running, e.g. '30 seconds'",
    )
    job.add_argument(
        "--baseline-end",
        type=date.fromisoformat,
        help="first day after the drift baseline",
    )
    job.add_argument(
        "--as-of", type=date.fromisoformat, help="day on which retraining is checked"
    )
    job.add_argument(
        "--model",
        dest="model_dir",
        help="score with the forest that a run saved in this folder",
    )
    job.add_argument(
        "--features",
        dest="features_dir",
        help="start from the features prepared in this folder",
    )
    job.set_defaults(action=_run_job)
    for command in (run, job):
        command.add_argument(
            "--max-train-rows",
            type=int,
            help="fit each forest on a seeded draw of so many rows",
        )
    return parser


def _validate_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    validated_df = validate_export_folder(spark, args.input_dir)
    save_table(
        validated_df.select("file_id", "file_name").distinct(),
        f"{args.output_dir}/file_names",
    )
    return validated_df


def _run_from_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = ForestSettings(max_train_rows=args.max_train_rows)
    return model_run.run_from_files(
        _validate_input(spark, args), RunFolder(spark, args.output_dir), settings
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return model_run.predict_lines(
        args.model_dir, _validate_input(spark, args), args.output_dir
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return model_run.write_compliance_report(spark, args.run_dir).select("summary.*")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job. Pass it any ``output_dir`` if it accepts one; otherwise save its result there under the job name."""
    job = jobs()[args.name]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    if "max_train_rows" in options and "settings" in job_params:
        options["settings"] = replace(
            job_params["settings"].default, max_train_rows=options.pop("max_train_rows")
        )
    if unsupported_flags := [
        _JOB_OPTIONS[name] for name in options if name not in job_params
    ]:
        raise InputError(f"{args.name} does not take {', '.join(unsupported_flags)}")
    if "output_dir" in job_params:
        return job(spark, args.data_dir, args.output_dir, **options)
    result_df = job(spark, args.data_dir, **options)
    return (
        save_table(result_df, f"{args.output_dir}/{args.name}")
        if args.output_dir
        else result_df
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wearlens").setLevel(logging.INFO)
    try:
        args.action(build_session(), args).show(truncate=60)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0
