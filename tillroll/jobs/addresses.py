"""Jobs that load address dumps from files named ``address/DUMPDATE_NUMBER.csv``."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import require_directory
from tillroll.functions.digests import rows_digest
from tillroll.plans.dumps.addresses import (
    ADDRESS_FIELDS,
    ADDRESS_SCHEMA,
    HISTORY_SCHEMA,
    newest_versions,
    parse_addresses,
    get_valid_addresses,
    version_periods,
)
from tillroll.scratch import cached, materialize
from tillroll.sinks.keyed import KeyedTable
from tillroll.sinks.partitioned import PartitionedTable

_LINE_SCHEMA = "file_name string, line_no int"


def address_lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of valid lines and their typed fields, partitioned by dump."""
    return PartitionedTable(
        spark, path, f"{_LINE_SCHEMA}, {ADDRESS_SCHEMA}, dump string", ["dump"]
    )


def address_quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of invalid lines with their raw text and error, partitioned by dump."""
    schema = f"{_LINE_SCHEMA}, line_text string, fault string, dump string"
    return PartitionedTable(spark, path, schema, ["dump"])


def address_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current address versions, with their source file and line number."""
    return KeyedTable(spark, path, f"{ADDRESS_SCHEMA}, {_LINE_SCHEMA}", ["address_id"])


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the SCD Type 2 table of all address versions and their validity periods."""
    return KeyedTable(spark, path, HISTORY_SCHEMA, ["address_id", "valid_from"])


def load_address_lines(
    csv_lines: DataFrame, table_dir: str | None, quarantine_dir: str | None
) -> None:
    """Write valid lines to a typed table and quarantine the rest, overwriting by dump partition."""
    spark = csv_lines.sparkSession
    table = address_lines_table(spark, require_directory("table_dir", table_dir))
    quarantine = address_quarantine_table(
        spark, require_directory("quarantine_dir", quarantine_dir)
    )
    partitions = [
        table.partition(summary.dump) for summary in _summarize_dumps(csv_lines)
    ]
    with cached(_with_dump_date(parse_addresses(csv_lines))) as lines:
        quarantine.replace(
            lines.filter(F.isnotnull("fault")).drop(*ADDRESS_FIELDS), partitions
        )
        table.replace(
            lines.filter(F.isnull("fault")).drop("line_text", "fault"), partitions
        )


def merge_address_dumps(csv_lines: DataFrame, table_dir: str | None) -> None:
    """Incrementally merge dumps into :func:`address_table`, one dump date at a time.

    The latest version of each address is kept, so dump order does not matter. Each step
    writes only the addresses that its dump changes. A file that is redelivered with
    different content retroactively replaces all of its earlier lines.
    """
    table = address_table(
        csv_lines.sparkSession, require_directory("table_dir", table_dir)
    )
    _merge_dumps(csv_lines, table, newest_versions)


def merge_address_history(csv_lines: DataFrame, table_dir: str | None) -> None:
    """Incrementally merge dumps into :func:`history_table`, like :func:`merge_address_dumps`.

    A late-arriving version is inserted at its chronological position in the history.
    """
    table = history_table(
        csv_lines.sparkSession, require_directory("table_dir", table_dir)
    )
    _merge_dumps(csv_lines, table, version_periods)


def _merge_dumps(
    csv_lines: DataFrame,
    table: KeyedTable,
    build_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """For each new or changed dump, recompute the affected addresses with ``build_rows``.

    Each step stores its dump's valid lines in an auxiliary table. They take effect only
    once the step is committed.
    """
    schema = f"{ADDRESS_SCHEMA}, {_LINE_SCHEMA}, step string"
    lines_table = PartitionedTable(
        table.spark, f"{table.path}/_lines/usable", schema, ["step"]
    )
    digests = table.latest_digests()

    def read_lines(dumps: Iterable[str]) -> DataFrame:
        steps = (f"{dump}@{digests[dump]}" for dump in dumps if dump in digests)
        return lines_table.read(map(lines_table.partition, steps)).drop("step")

    for summary in _summarize_dumps(csv_lines):
        if digests.get(summary.dump) == summary.digest:
            continue
        # The file name range filter is pushed down, so the scan can skip the other dumps.
        in_range = csv_lines.filter(
            F.col("file_name").between(summary.first_file, summary.last_file)
        )
        incoming = _with_dump_date(in_range).filter(F.col("dump") == summary.dump)
        step = f"{summary.dump}@{summary.digest}"
        previous_lines = read_lines([summary.dump])
        retained_lines = previous_lines.join(
            incoming.select("file_name").distinct(), "file_name", "anti"
        )
        lines = get_valid_addresses(incoming).unionByName(retained_lines)
        lines_table.replace(
            lines.withColumn("step", F.lit(step)), [lines_table.partition(step)]
        )
        digests[summary.dump] = summary.digest
        affected_ids = (
            previous_lines.union(read_lines([summary.dump]))
            .select("address_id")
            .distinct()
        )
        affected_ids = materialize(affected_ids)
        existing_rows = table.read()
        all_lines = read_lines(digests)
        new_rows = build_rows(all_lines.join(affected_ids, "address_id", "semi"))
        table.replace(
            step, existing_rows.join(affected_ids, "address_id", "semi"), new_rows
        )


def _with_dump_date(lines: DataFrame) -> DataFrame:
    dump_date = F.regexp_substr("file_name", F.lit(r"\d{4}-\d{2}-\d{2}(?=[^/]*\z)"))
    return lines.withColumn("dump", F.coalesce(dump_date, F.lit("undated")))


def _summarize_dumps(csv_lines: DataFrame) -> list[Row]:
    """Return one row per dump date, oldest first, with its content digest and file name range."""
    return sorted(
        _with_dump_date(csv_lines.filter("table_name = 'address'"))
        .groupBy("dump")
        .agg(
            rows_digest("file_name", "line_no", "line_text").alias("digest"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .collect()
    )
