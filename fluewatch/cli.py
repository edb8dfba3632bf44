"""Command-line interface: one subcommand per query, with the query's keyword arguments as options."""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timezone
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from fluewatch import queries
from fluewatch.session import build_session, create_local_session

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions in `fluewatch.queries` that take (spark, data_dir), keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    ]
    return discover_queries(*modules)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def moment(text: str) -> datetime:
    """Parse `now` or an ISO 8601 timestamp, assuming UTC if it has no offset."""
    if text == "now":
        return datetime.now(timezone.utc)
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _get_keyword_params(target: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(target).parameters.values()
        if p.default is not p.empty
    ]


def _iter_query_options(query: Query) -> Iterator[inspect.Parameter]:
    """Yield the query's keyword parameters, flattening dataclass parameters into their fields."""
    for param in _get_keyword_params(query):
        if dataclasses.is_dataclass(param.annotation):
            for field in _get_keyword_params(param.annotation):
                yield field.replace(default=getattr(param.default, field.name))
        else:
            yield param


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        param.name: (
            param.annotation(**_build_kwargs(param.annotation, args))
            if dataclasses.is_dataclass(param.annotation)
            else getattr(args, param.name, param.default)
        )
        for param in _get_keyword_params(target)
    }


class _NamedValues(argparse.Action):
    """Parse NAME=VALUE arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argparse_kwargs(kind: object) -> dict[str, object] | None:
    """Return the `add_argument` kwargs for a type annotation, or None if the CLI does not support the type."""
    origin = typing.get_origin(kind)
    type_args = typing.get_args(kind)
    if origin is UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin is Mapping:
        return {"nargs": "+", "action": _NamedValues, "metavar": "NAME=VALUE"}
    if origin is not None:
        return None
    overrides = {
        bool: {"action": argparse.BooleanOptionalAction},
        datetime: {"type": moment},
    }
    return overrides.get(kind, {"type": getattr(kind, "parse", kind)})


def build_parser(offered: Mapping[str, Query] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fluewatch", description="Emission reports and sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in sorted((offered or get_all_queries()).items()):
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="otherwise, the rows to print",
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for option in _iter_query_options(query):
            if argparse_kwargs := _get_argparse_kwargs(option.annotation):
                flag = "--" + option.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=option.default,
                    help="default: %(default)s",
                    **argparse_kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Query] | None = None
) -> None:
    args = build_parser(offered).parse_args(argv)
    spark = (
        create_local_session(args.local)
        if args.local
        else build_session(f"fluewatch {args.query.__name__}")
    )
    result = args.query(spark, args.data_dir, **_build_kwargs(args.query, args))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
