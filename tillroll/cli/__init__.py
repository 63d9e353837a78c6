"""Command-line interface. A load exits with status 1 if any of its runs failed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from tillroll.cli import rentals, sales, streams
from tillroll.cli.options import OPTIONS
from tillroll.session import build_session


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse the arguments, storing the selected subcommand's handler in ``command``."""
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in (
        rentals.COMMANDS | sales.COMMANDS | streams.COMMANDS
    ).items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    with build_session() as spark:
        return args.command(spark, args)
