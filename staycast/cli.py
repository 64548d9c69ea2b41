"""Run any job from the command line: ``python -m staycast JOB DATA_DIR [--out-dir DIR] ...``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from staycast import plans, streaming
from staycast.runtime import start_session
from staycast.streaming.batches import Pace

log = logging.getLogger(__name__)

Jobs = dict[str, Callable[..., DataFrame]]

_INPUT_PARAMS = ("data_dir", "csv_path")
_PATH_ARG_HELP = {
    "data_dir": "the folder of the input tables, or another job's output folder",
    "csv_path": "a CSV file, or a folder of them",
    "out_dir": "where to write; default: a new folder under spark.checkpoint.dir",
    "models_dir": "where the preprocessor and models are saved; default: data_dir",
    "store_dir": "a written feature store; default: build one",
    "training_dir": "the output folder of training",
    "markets_dir": "the output folder of retrain_markets; default: retrain first",
    "runs_dir": "where the training runs are recorded; default: data_dir",
    "registry_dir": "where the model registry is",
}
_OPTION_TYPES = {str: str, str | None: str, int: int, float: float}


def discover_jobs(module: ModuleType) -> Jobs:
    """Return a module's jobs by name. A job is a public function that takes an input path and returns a DataFrame."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        takes_input = any(
            parameter in signature.parameters for parameter in _INPUT_PARAMS
        )
        if (
            not name.startswith("_")
            and takes_input
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return jobs


def get_churn_jobs() -> Jobs:
    """Return all batch and streaming churn jobs by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= discover_jobs(import_module(module.name))
    return jobs


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its parameters as arguments."""
    parser = argparse.ArgumentParser(
        prog="staycast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_churn_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-as",
            metavar="PATH",
            help="write the returned rows to this new Parquet table",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise print this many of them",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is str and parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=_PATH_ARG_HELP[parameter.name])
    elif parameter.annotation is Pace:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.annotation in _OPTION_TYPES:
        arg_type = _OPTION_TYPES[parameter.annotation]
        help_text = _PATH_ARG_HELP.get(parameter.name, "default: %(default)s")
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job, save_as, num_rows = (options.pop(name) for name in ("job", "save_as", "show"))
    if "files_per_batch" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session(f"staycast {job.__name__}")
    if options.get("out_dir", "") is None and not spark.conf.get(
        "spark.checkpoint.dir", None
    ):
        log.warning(
            "Without --out-dir or spark.checkpoint.dir, what this job writes is gone when it ends."
        )
    result = job(spark, **options)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(num_rows, truncate=60)
