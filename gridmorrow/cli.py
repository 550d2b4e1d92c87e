"""Command-line interface that exposes each query or job as a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridmorrow import plans
from gridmorrow.models.series_models import Rounds
from gridmorrow.periods import Bound
from gridmorrow.session import build_session
from gridmorrow.sources.store import COMPACTABLE_TABLES, Store
from gridmorrow.streaming.runner import Pace

COMMON_PARAMETERS = ["spark", "inputs_dir", "store_dir"]

# argparse settings by parameter type. Parameters of other types are only available to Python callers.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    float: {"type": float},
    Pace: {"type": lambda json_text: Pace(**json.loads(json_text))},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Sequence[Bound]: {"nargs": "+"},
    **{annotation: {"type": json.loads} for annotation in (Rounds, Mapping[str, str])},
    **{annotation: {"type": date.fromisoformat} for annotation in (date, date | None)},
    **{annotation: {"type": int} for annotation in (int, int | None)},
    **{annotation: {} for annotation in (str, str | None, Bound, Bound | None)},
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in :mod:`gridmorrow.plans` that take the common parameters, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[: len(COMMON_PARAMETERS)]
        == COMMON_PARAMETERS
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridmorrow",
        description="Day-ahead electricity load forecasting on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in discover_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_directory_arguments(subparser, store_required=False)
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
        for parameter in list(inspect.signature(query).parameters.values())[
            len(COMMON_PARAMETERS) :
        ]:
            if parameter.annotation in ARGPARSE_KWARGS_BY_TYPE:
                _add_option(subparser, parameter)
    compact_parser = subparsers.add_parser(
        "compact", help="Merge the versions of each month of some tables of a store."
    )
    _add_directory_arguments(compact_parser, store_required=True)
    compact_parser.add_argument("tables", nargs="+", choices=COMPACTABLE_TABLES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridmorrow").setLevel(logging.INFO)
    spark = build_session()
    command = options.pop("command")
    if command == "compact":
        store = Store(spark, options["inputs_dir"], options["store_dir"])
        for table in options["tables"]:
            store.named(table).compact()
        return
    output_dir = options.pop("output")
    result_df = discover_queries()[command](spark, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


def _add_directory_arguments(
    parser: argparse.ArgumentParser, store_required: bool
) -> None:
    parser.add_argument(
        "--inputs", dest="inputs_dir", required=True, help="folder of the input tables"
    )
    parser.add_argument(
        "--store", dest="store_dir", required=store_required, help="folder of the store"
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
