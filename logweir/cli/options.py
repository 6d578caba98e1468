"""Generate CLI options from function signatures and bind parsed options to arguments."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from logweir.store.dataset import Dataset

_REQUIRED = inspect.Parameter.empty
_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for name, param_type, default in _iter_cli_parameters(function):
        if param_type is Dataset:
            parser.add_argument(
                "--dataset", required=True, help="a database in the catalog"
            )
            parser.add_argument(
                "--project", help="its owner, which is put before its name"
            )
        elif dataclasses.is_dataclass(param_type):
            defaults = param_type() if default is _REQUIRED else default
            for field, field_type in get_type_hints(param_type).items():
                _add_option(parser, field, field_type, getattr(defaults, field))
        else:
            _add_option(parser, name, param_type, default)


def bind_options(
    function: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict[str, Any]:
    """Build the keyword arguments for ``function`` from parsed options."""
    kwargs = {}
    for name, param_type, _ in _iter_cli_parameters(function):
        if param_type is Dataset:
            kwargs[name] = Dataset.of_project(spark, options.project, options.dataset)
        elif dataclasses.is_dataclass(param_type):
            kwargs[name] = param_type(
                **{key: getattr(options, key) for key in get_type_hints(param_type)}
            )
        else:
            kwargs[name] = getattr(options, name)
    return kwargs


def _iter_cli_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if type_hints[name] is not SparkSession:
            yield name, type_hints[name], parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = next(iter(get_args(param_type)), param_type)
    parser.add_argument(
        flag,
        type=_CONVERTERS.get(value_type, value_type),
        nargs="*" if get_origin(param_type) is Sequence else None,
        required=default is _REQUIRED,
        default=default,
        help=None if default in (_REQUIRED, None) else "default: %(default)s",
    )
