"""Command-line interface: one subcommand per job, plus ``plan <name>`` for predefined plans."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from logweir.cli import commands
from logweir.cli.options import add_options, bind_options
from logweir.plans import analysis, collection, learning, monitoring, store, streaming
from logweir.session import configure, get_session
from logweir.store.dataset import dropping_scratch_datasets


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public (no leading underscore) functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


PLANS = public_functions(collection, store, monitoring, analysis, streaming, learning)


def build_parser() -> argparse.ArgumentParser:
    """Build subcommands, options and help text from function signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="logweir", description="Log analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in public_functions(commands).items():
        _add_command(subparsers, name.replace("_", "-"), function)
    plan_parser = subparsers.add_parser(
        "plan", help="Run a ready-made plan over a folder of tables."
    )
    plan_subparsers = plan_parser.add_subparsers(required=True, metavar="name")
    for name, function in PLANS.items():
        _add_command(plan_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. If it returns a DataFrame, save it as Parquet or show its first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    spark = configure(spark) if spark else get_session()
    with dropping_scratch_datasets():
        result = args.function(spark, **bind_options(args.function, args, spark))
        if isinstance(result, DataFrame) and args.save:
            result.write.parquet(args.save)
        elif isinstance(result, DataFrame):
            result.show(truncate=60)


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, function: Callable
) -> None:
    docstring = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    add_options(parser, function)
    if function.__annotations__["return"] == "DataFrame":
        parser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet"
        )
    parser.set_defaults(function=function)
