"""Run a batch job, streaming job or built-in query from the command line.

Each command's options map to its function's parameters. Pass a table as a Parquet path, or as text:FOLDER to
read each file in a directory whole. Pass structured settings as JSON. @FILE reads options from a file, one per
line, which keeps connection settings out of the process list.
"""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from importlib import import_module
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tastemill import plans
from tastemill.jobs import (
    feedback,
    ingestion,
    lake,
    maintenance,
    personalization,
    preparation,
    recommendation,
    serving,
    training,
    warehouse,
)
from tastemill.models.factors import FactorModel
from tastemill.session import build_session
from tastemill.sources.api import Endpoint, HttpEndpoint
from tastemill.sources.files import read_text_files
from tastemill.streaming import events, learning, monitoring, scoring

log = logging.getLogger(__name__)

JOBS = (
    ingestion.extract_api,
    ingestion.page_through_api,
    ingestion.extract_database,
    ingestion.ingest_csv_drops,
    ingestion.convert_csv_to_json,
    ingestion.convert_json_to_csv,
    lake.load_directory,
    lake.archive_old_files,
    lake.list_stored_files,
    lake.storage_usage,
    warehouse.load_category_summary,
    warehouse.load_cleaned_summary,
    warehouse.load_price_bands,
    warehouse.load_concurrently,
    warehouse.load_merged,
    warehouse.load_increment,
    warehouse.reconcile_loads,
    maintenance.load_catalog,
    maintenance.apply_deletions,
    maintenance.build_bridges,
    maintenance.merge_ratings,
    preparation.clean_listings,
    preparation.clean_csv,
    preparation.normalize_features,
    preparation.separate_outliers,
    preparation.split_dataset,
    training.train_from_config,
    training.search_factor_grid,
    training.cross_validate_factors,
    training.evaluate_factor_lists,
    training.train_until_stable,
    training.train_with_confidence,
    training.train_on_schedule,
    training.refine_by_gradient,
    training.compare_neural_settings,
    training.train_neural_ratings,
    training.train_like_classifier,
    training.recommend_with_network,
    training.train_pairwise_ranking,
    training.maintain_factor_tables,
    personalization.personalize,
    personalization.personalize_implicit,
    personalization.predict_held_out,
    personalization.train_then_follow_feedback,
    personalization.run_programme,
    recommendation.recommend_by_neighbors,
    recommendation.compare_neighborhoods,
    recommendation.export_unrated_items,
    recommendation.recommend_hybrid,
    recommendation.stack_recommenders,
    recommendation.publish_lists,
    recommendation.roll_back_lists,
    feedback.run_feedback_loop,
    serving.score_requests,
    serving.export_biased_predictions,
    serving.report_evaluation,
    serving.log_daily_metrics,
    events.publish_interactions,
    events.consume_feedback,
    events.route_events,
    events.deduplicate_events,
    monitoring.monitor_requests,
    monitoring.monitor_bus,
    monitoring.track_feedback_scores,
    scoring.score_interactions,
    learning.update_factors_online,
)


def get_builtin_queries() -> list[Callable]:
    """Return all public functions in ``tastemill.plans`` with the signature ``(spark, data_dir)``."""
    modules = (
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    )
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    ]


def _argparse_type_kwargs(kind: Any) -> dict[str, Any]:
    """Return the ``add_argument`` kwargs for parsing a value with the given type annotation."""
    if get_origin(kind) is UnionType:
        return _argparse_type_kwargs(get_args(kind)[0])
    if get_origin(kind) is Sequence:
        return {**_argparse_type_kwargs(get_args(kind)[0]), "nargs": "+"}
    if get_origin(kind) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if kind is bool:
        return {"type": json.loads, "metavar": "true|false"}
    if kind is Endpoint:
        return _argparse_type_kwargs(HttpEndpoint)
    if is_dataclass(kind):
        return {"type": lambda text: kind(**json.loads(text)), "metavar": "JSON"}
    if kind is DataFrame:
        return {"metavar": "TABLE"}
    return {"type": datetime.fromisoformat if kind is datetime else kind}


def _argparse_default_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.default is parameter.empty:
        return {"required": True}
    return {"default": parameter.default, "help": "default: %(default)s"}


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to all jobs and built-in queries."""
    parser = argparse.ArgumentParser(
        "tastemill", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions or (*JOBS, *get_builtin_queries()):
        doc = inspect.getdoc(function).replace("``", "")
        command = commands.add_parser(
            function.__name__,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
        )
        command.set_defaults(function=function)
        for name, parameter in inspect.signature(function).parameters.items():
            if parameter.annotation is not SparkSession:
                command.add_argument(
                    f"--{name.replace('_', '-')}",
                    **_argparse_type_kwargs(parameter.annotation),
                    **_argparse_default_kwargs(parameter),
                )
        command.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        command.add_argument(
            "--save", metavar="PATH", help="store the result as a new Parquet table"
        )
    return parser


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(options, parameter.name)
        if parameter.annotation is not DataFrame:
            return value
        if value.startswith("text:"):
            return read_text_files(spark, value.removeprefix("text:"))
        return spark.read.parquet(value)

    result = options.function(
        *map(resolve_argument, inspect.signature(options.function).parameters.values())
    )
    if isinstance(result, FactorModel):
        result = result.stacked()
    tables = {"": result} if isinstance(result, DataFrame) else result or {}
    for name, table in tables.items():
        if options.save:
            table.write.parquet(f"{options.save}/{name}")
        if options.show:
            table.show(options.show)


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = build_parser(functions).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    try:
        _run_command(build_session(f"tastemill {options.function.__name__}"), options)
    except Exception:
        log.exception("%s failed", options.function.__name__)
        return 1
    return 0
