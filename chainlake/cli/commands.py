"""Subcommand decorator and shared argument definitions."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chainlake.functions.dates import parse_day
from chainlake.plans import compaction, register
from chainlake.sources.definitions import DEFAULT_SCHEMA
from chainlake.storage.progress import FIRST_RUN

Handler = Callable[[SparkSession, Namespace], None]


def _parse_date_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_duration_days(text: str) -> timedelta:
    return timedelta(days=float(text))


_ARGUMENTS = {
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--bucket": {
        "help": "URI of the <block_id>.cbor objects, instead of the block_objects table"
    },
    "--database": {"help": "catalog database in which to publish the typed tables"},
    "--run-id": {
        "default": FIRST_RUN,
        "help": "the same id resumes; a new one redoes the dates",
    },
    "--release-log": {
        "action": "store_true",
        "help": "keep the raw log in the archive only",
    },
    "--legacy": {"action": "store_true", "help": "apply the legacy extraction rules"},
    "--max-heights": {"type": int, "help": "the most heights to take in this run"},
    "--target-bytes": {"type": int, "default": compaction.DEFAULT_FILE_BYTES},
    "--schema": {
        "default": DEFAULT_SCHEMA,
        "help": "the warehouse schema that holds the tables",
    },
    "--database-no": {
        "type": int,
        "default": register.DEFAULT_DATABASE_NO,
        "help": "the warehouse's number in the dashboard catalog",
    },
    "--location": {"help": "the exports folder as the warehouse sees it"},
    "--apply": {
        "action": "store_true",
        "help": "withdraw the entries, and do not just list them",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it a sample is printed"
    },
    "--root": {
        "required": True,
        "help": "folder for the stream's checkpoint and output",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--late-days": {
        "type": _parse_duration_days,
        "help": "drop rows that arrive later than this",
    },
    "days": {"nargs": "+", "type": _parse_date_arg, "metavar": "YYYY-MM-DD"},
    "first": {"type": _parse_date_arg},
    "last": {"type": _parse_date_arg},
    "folder": {},
    "account": {"help": "sixteen hex digits, without 0x"},
    "records": {"help": "folder in which execution records arrive"},
    "transactions": {"help": "folder in which transactions arrive"},
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The handler's docstring is used as the help text."""

    name: str
    handler: Handler
    arguments: Mapping[str, Mapping[str, Any]]


def command(
    name: str, /, *arguments: str, **choices: Iterable[str]
) -> Callable[[Handler], Command]:
    """Return a decorator that turns a handler into a subcommand with the given shared ``arguments``.

    Each keyword adds a leading positional argument with a fixed set of choices.
    """
    choice_args = {
        key: {
            "choices": list(values),
            "metavar": key.upper(),
            "help": "one of: %(choices)s",
        }
        for key, values in choices.items()
    }
    shared_args = {argument: _ARGUMENTS[argument] for argument in arguments}
    return lambda handler: Command(name, handler, choice_args | shared_args)


def write_or_show(result: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet to ``--output`` if set; otherwise print its first rows."""
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
