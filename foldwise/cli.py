"""The command line: a whole study, any of its stages, scoring, or one of the ready-made jobs."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from foldwise import plans, streaming
from foldwise.learning.random_search import SearchBudget
from foldwise.operators.trials import TRIAL_BUDGET
from foldwise.plans.ingestion import audit_csv_folder
from foldwise.runtime import build_session
from foldwise.sources.exam_csv import read_lines
from foldwise.sources.model_configs import load_grids, read_config_files
from foldwise.sources.model_store import load_model
from foldwise.sources.workspace import Workspace
from foldwise.study.classical import compare_models
from foldwise.study.full import run_study
from foldwise.study.neural import study_network
from foldwise.study.prediction import score_delivery
from foldwise.study.preparation import prepare
from foldwise.study.training_data import load_training_set


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `plans` and `streaming` that take `data_dir`, by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Prepare CSV files, compare the configured models and search for a network."""
    return run_study(
        read_lines(spark, args.csv),
        load_grids(read_config_files(spark, args.config)),
        Workspace(spark, args.output),
        SearchBudget(args.trials),
        study_id=args.study_id,
        quoted=args.quoted,
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the header and the lines of each CSV file."""
    return Workspace(spark, args.output).replace(
        "reports/files", audit_csv_folder(spark, args.csv)
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, profile and standardize CSV files."""
    return prepare(
        read_lines(spark, args.csv), Workspace(spark, args.output), quoted=args.quoted
    )


def _classical(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune and compare the configured models on the prepared features."""
    grids = load_grids(read_config_files(spark, args.config))
    workspace = Workspace(spark, args.output)
    with load_training_set(workspace) as training_set:
        return compare_models(training_set, grids, workspace)


def _network(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search for a network on the prepared features."""
    workspace = Workspace(spark, args.output)
    with load_training_set(workspace) as training_set:
        return study_network(training_set, workspace, SearchBudget(args.trials)).metrics


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the exams of CSV files with a stored model, and quarantine the other lines."""
    workspace = Workspace(spark, args.output)
    model = load_model(workspace, args.model)
    return score_delivery(read_lines(spark, args.csv), model, workspace, args.quoted)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of Parquet tables and store its result."""
    job = get_builtin_jobs()[args.name]
    options = {"output_dir": args.output, "budget": SearchBudget(args.trials)}
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result_df = job(spark, args.data, **kwargs)
    return Workspace(spark, args.output).replace(f"results/{args.name}", result_df)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "name": {
            "choices": sorted(get_builtin_jobs()),
            "metavar": "JOB",
            "help": "%(choices)s",
        },
        "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
        "--csv": {
            "required": True,
            "help": "a headered CSV file of exams, or a folder of them",
        },
        "--quoted": {
            "action": "store_true",
            "help": "allow quotes, and numbers like 1e3 and .5",
        },
        "--config": {
            "required": True,
            "help": "JSON file of models and their parameter grids",
        },
        "--model": {
            "required": True,
            "help": "name of a model stored in the output folder",
        },
        "--trials": {
            "type": int,
            "default": TRIAL_BUDGET,
            "help": "network trials per fold",
        },
        "--study-id": {
            "default": "study",
            "help": "change it to record a study afresh",
        },
        "--output": {"required": True, "help": "folder that results are kept in"},
        "--master": {"help": "Spark master, if spark-submit does not set one"},
    }
    commands = {
        _study: ("--csv", "--quoted", "--config", "--trials", "--study-id"),
        _audit: ("--csv",),
        _prepare: ("--csv", "--quoted"),
        _classical: ("--config",),
        _network: ("--trials",),
        _score: ("--csv", "--quoted", "--model"),
        _job: ("name", "--data", "--trials"),
    }
    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for handler, flags in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in (*flags, "--output", "--master"):
            subparser.add_argument(flag, **options[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(args.master), args).show(truncate=False)
