"""Command-line interface with one subcommand per job. See ``python -m chainlake --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from chainlake.cli import analysis, daily, streams, upkeep
from chainlake.cli.commands import Command
from chainlake.queries.index import QUERIES
from chainlake.session import build_session
from chainlake.storage import scratch

_COMMANDS = [
    member
    for module in (daily, upkeep, streams, analysis)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def build_parser() -> ArgumentParser:
    """Build the argument parser, registering each subcommand's function as ``handler``."""
    parser = ArgumentParser(prog="chainlake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in _COMMANDS:
        help_text = command.handler.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(handler=command.handler)
        for name, options in command.arguments.items():
            subparser.add_argument(name, **options)
    subparsers.add_parser("queries", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Scratch data is deleted on success and kept on failure."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            *(f"{name}: {query.__doc__}" for name, query in QUERIES.items()), sep="\n"
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("chainlake").setLevel(logging.INFO)
    spark = build_session()
    args.handler(spark, args)
    scratch.cleanup_scratch(spark)
