"""Shared CLI option definitions. An option has the same meaning in every command that takes it."""

import os
from argparse import ArgumentTypeError
from datetime import date
from pathlib import Path

from tillroll.queries.catalogue import QUERIES


def _read_env_var(name: str) -> str:
    if name not in os.environ:
        raise ArgumentTypeError(f"the environment variable {name} is not set")
    return os.environ[name]


def _parse_assignment(text: str) -> tuple[str, str | int]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, int(value) if value.isdecimal() else value


OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "script": {
        "type": Path,
        "help": "local file with statements separated by semicolons",
    },
    "--data": {"required": True, "help": "folder with one NAME.parquet per table"},
    "--csv-files": {
        "action": "store_true",
        "help": "--data is a folder of CSV exports instead",
    },
    "--set": {
        "type": _parse_assignment,
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "arguments of the query, such as as_of=2023-01-01",
    },
    "--csv": {"required": True, "help": "folder of CSV files to read"},
    "--replies": {"required": True, "help": "Parquet table of API replies"},
    "--page-files": {
        "action": "store_true",
        "help": "--replies is a folder of page files instead",
    },
    "--date": {
        "required": True,
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD",
    },
    "--landing": {
        "required": True,
        "help": "folder of page files, one subfolder per feed",
    },
    "--only": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "dates to read (default: all)",
    },
    "--month": {"help": "redo only this month, as YYYY-MM"},
    "--table": {"required": True, "help": "folder that the compact command wrote"},
    "--out": {"required": True, "help": "folder to write to"},
    "--quarantine": {
        "required": True,
        "help": "folder for input that cannot be loaded",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print (default: %(default)s)",
    },
    "--feeds": {"required": True, "help": "CSV file with the columns feed_id and url"},
    "--credential-env": {
        "type": _read_env_var,
        "dest": "credential",
        "metavar": "NAME",
        "help": "environment variable that holds the Authorization header",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "parallel runs (default: %(default)s)",
    },
    "--retries": {
        "type": int,
        "default": 3,
        "help": "retries per page (default: %(default)s)",
    },
    "--delay": {
        "type": float,
        "default": 30,
        "help": "seconds before a retry (default: 30)",
    },
    "--arrivals": {
        "required": True,
        "help": "folder in whose subfolder NAME new files appear",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
}
