"""CLI with one subcommand per job, plus ``forecast``, ``report`` and ``timeline`` for single requests."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sheafcast.catalog import get_all_jobs
from sheafcast.models.per_series import REPORT_METHODS
from sheafcast.plans.champions import champion_lookup
from sheafcast.plans.charts import (
    CHART_MODELS,
    requested_timelines,
    build_single_request,
)
from sheafcast.plans.reports import evaluation_reports, evaluation_reports_series
from sheafcast.plans.requests import (
    answer_requests_one_shot,
    answer_requests_recursive,
    answer_requests_series_models,
)
from sheafcast.plans.saved import ModelMismatchError
from sheafcast.sources.schemas import MissingColumnsError
from sheafcast.sources.store import Table

FORECAST_METHODS = {
    "one-shot": answer_requests_one_shot,
    "recursive": answer_requests_recursive,
    "series-model": answer_requests_series_models,
}
_CONVERTERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save or show its result. Logs the path of every table that is written in full."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sheafcast").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    spark = (
        SparkSession.builder.appName(f"sheafcast {args.command}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    try:
        result_df = args.run(spark, args)
    except (FileNotFoundError, MissingColumnsError, ModelMismatchError) as exc:
        parser.error(str(exc))
    if args.save_as:
        Table(spark, args.save_as).replace(result_df)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's options from its function's optional parameters."""
    parser = argparse.ArgumentParser(
        prog="sheafcast", description="Crop statistics and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--data-dir", required=True, help="the folder that holds the input tables"
        )
        command.add_argument(
            "--save-as",
            metavar="PATH",
            help="save the result (.csv, .json, .parquet), don't show it",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        command.set_defaults(run=handler)
        return command

    forecast = add_command(
        "forecast", "Forecast one month of one series.", _run_forecast
    )
    forecast.add_argument("year", type=int)
    forecast.add_argument("month", help="an English month name")
    forecast.add_argument("--method", choices=FORECAST_METHODS, default="one-shot")
    report = add_command(
        "report", "Report one model's test errors on one series.", _run_report
    )
    report.add_argument(
        "--model",
        help="linear, random forest, boosted, arima or sarima; by default the champion",
    )
    timeline = add_command(
        "timeline",
        "Line up one series' production with one model's predictions.",
        _run_timeline,
    )
    timeline.add_argument("model", type=str.lower, choices=CHART_MODELS)
    timeline.add_argument("--output-dir")
    for command in (forecast, report, timeline):
        command.add_argument("crop")
        command.add_argument("district")
        command.add_argument("--model-dir")

    for name, job in get_all_jobs().items():
        command = add_command(
            name, inspect.getdoc(job).replace("``", ""), _make_job_runner(job)
        )
        for option in _get_job_options(job):
            _add_option(command, option.name, option.annotation, option.default)
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                command,
                f"{name}_{field.name}",
                field.type,
                getattr(default, field.name),
            )
    elif annotation is bool:
        command.add_argument(flag, action="store_true")
    elif typing.get_origin(annotation) is Sequence:
        (item_type,) = typing.get_args(annotation)
        help_text = f"default: {' '.join(map(str, default))}" if default else None
        command.add_argument(
            flag,
            nargs="+",
            type=_CONVERTERS.get(item_type, str),
            default=default,
            help=help_text,
        )
    else:
        help_text = None if default is None else f"default: {default}"
        command.add_argument(
            flag, type=_CONVERTERS.get(annotation, str), default=default, help=help_text
        )


def _make_job_runner(
    job: Callable,
) -> Callable[[SparkSession, argparse.Namespace], DataFrame]:
    def get_value(args: argparse.Namespace, option: inspect.Parameter) -> object:
        if not dataclasses.is_dataclass(option.default):
            return getattr(args, option.name)
        fields = dataclasses.fields(option.default)
        return type(option.default)(
            *(getattr(args, f"{option.name}_{field.name}") for field in fields)
        )

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        return job(
            spark,
            args.data_dir,
            **{
                option.name: get_value(args, option) for option in _get_job_options(job)
            },
        )

    return run


def _run_forecast(spark: SparkSession, asked: argparse.Namespace) -> DataFrame:
    request_df = spark.createDataFrame(
        [(1, asked.year, asked.month, asked.crop, asked.district)],
        "request_id bigint, yr int, month_name string, crop string, district string",
    )
    forecast_df = FORECAST_METHODS[asked.method](
        spark, asked.data_dir, requests=request_df, model_dir=asked.model_dir
    )
    if asked.method == "one-shot":
        champion_df = champion_lookup(
            spark, asked.data_dir, requests=request_df, model_dir=asked.model_dir
        )
        forecast_df = forecast_df.join(
            champion_df.select("request_id", "mae"), "request_id"
        )
    return forecast_df.drop("request_id")


def _run_report(spark: SparkSession, asked: argparse.Namespace) -> DataFrame:
    request_df = build_single_request(spark, asked.model, asked.crop, asked.district)
    if (asked.model or "").upper() in REPORT_METHODS:
        return evaluation_reports_series(
            spark, asked.data_dir, requests=request_df
        ).drop("report_id")
    return evaluation_reports(
        spark, asked.data_dir, requests=request_df, model_dir=asked.model_dir
    ).drop("report_id")


def _run_timeline(spark: SparkSession, asked: argparse.Namespace) -> DataFrame:
    request_df = build_single_request(spark, asked.model, asked.crop, asked.district)
    timeline_df = requested_timelines(
        spark,
        asked.data_dir,
        asked.output_dir,
        requests=request_df,
        model_dir=asked.model_dir,
    )
    return timeline_df.drop("n_requests").orderBy("month_start")
