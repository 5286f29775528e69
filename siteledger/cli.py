"""Command-line interface with one subcommand per query and one option per keyword-only parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from siteledger.queries import discover_queries
from siteledger.session import build_session

_PARSERS = {"int": int, "float": float, "date": date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, then save its result as Parquet or show its first rows."""
    options = vars(_build_parser().parse_args(argv))
    query, data_dir, save_path, num_rows = (
        options.pop(name) for name in ("query", "data_dir", "save", "show")
    )
    result_df = query(build_session(), data_dir, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siteledger", description="Equipment stock-keeping on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(discover_queries().items()):
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    type_names = parameter.annotation.split(" | ")
    if type_names == ["bool"]:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=_PARSERS.get(type_names[0], str),
        nargs="+" if "Sequence[str]" in type_names else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )
