"""Run one corpus query on a folder of tables."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.cli.options import OPTIONS
from tillroll.cli.output import save_or_show
from tillroll.llm import queries
from tillroll.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.secret_scan,
        queries.licence_scan,
        queries.quality_rules,
        queries.quality_classifier,
        queries.line_dedup,
        queries.near_duplicates,
        queries.fingerprints,
        queries.source_mix,
        queries.sequence_packing,
        queries.formatted_chats,
    )
}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    parser.add_argument("name", choices=list(_QUERIES))
    for option in ("--data", "--save", "--show"):
        parser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> int:
    return save_or_show(_QUERIES[args.name](spark, args.data), args)


if __name__ == "__main__":
    arguments = parse_arguments(None)
    with build_session() as session:
        sys.exit(run(session, arguments))
