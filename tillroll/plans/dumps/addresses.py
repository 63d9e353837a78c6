"""Parsing, versioning and per-country counts of addresses from CSV dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import strict_integer, strict_number
from tillroll.functions.dates import strict_utc_time
from tillroll.functions.evaluation import evaluate_once
from tillroll.operators.joins import sum_by
from tillroll.operators.ranking import latest_per_key, with_lag
from tillroll.plans.dumps.lines import (
    LINE_KEY,
    parse_data_lines,
    get_latest_line_per_id,
)

ADDRESS_TYPES = {
    "address_id": "bigint",
    "address": "string",
    "district": "string",
    "city_id": "bigint",
    "postal_code": "string",
    "delivery_fee": "double",
    "last_update": "timestamp_ntz",
}
ADDRESS_FIELDS = list(ADDRESS_TYPES)
ADDRESS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ADDRESS_TYPES.items()
)

_ATTRIBUTE_FIELDS = ADDRESS_FIELDS[1:-1]
HISTORY_SCHEMA = (
    "address_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    + (", ".join(f"{name} {ADDRESS_TYPES[name]}" for name in _ATTRIBUTE_FIELDS))
)

# Address versions are ordered by update time, with ties broken by file name and line number.
VERSION_COLUMNS = ["last_update", *LINE_KEY]

_PARSERS = {
    "bigint": strict_integer,
    "double": strict_number,
    "timestamp_ntz": strict_utc_time,
}


def parse_addresses(csv_lines: DataFrame) -> DataFrame:
    """Parse each address line into typed fields, or record its first error in ``fault``.

    The error codes are ``field_count``, ``missing_value`` (null id or timestamp) and ``bad_value``.
    """
    lines = parse_data_lines(csv_lines, "address", ADDRESS_FIELDS)
    parsers = {
        name: _PARSERS[dtype]
        for name, dtype in ADDRESS_TYPES.items()
        if dtype in _PARSERS
    }
    parsed = F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in parsers.items())
    )
    parse_failures = [F.isnotnull(name) & F.isnull(f"typed.{name}") for name in parsers]
    error_code = (
        F.when(F.col("field_count") != len(ADDRESS_FIELDS), "field_count")
        .when(F.isnull("address_id") | F.isnull("last_update"), "missing_value")
        .when(F.greatest(*parse_failures), "bad_value")
    )
    values = {
        name: F.col(f"typed.{name}" if name in parsers else name)
        for name in ADDRESS_FIELDS
    }
    return (
        lines.withColumn("typed", evaluate_once(parsed))
        .withColumn("fault", error_code)
        .withColumns(
            {name: F.when(F.isnull("fault"), value) for name, value in values.items()}
        )
        .select(*LINE_KEY, "line_text", "fault", *ADDRESS_FIELDS)
    )


def get_valid_addresses(csv_lines: DataFrame) -> DataFrame:
    """Return the typed fields of each valid address line, with its file name and line number."""
    return (
        parse_addresses(csv_lines)
        .filter(F.isnull("fault"))
        .select(*ADDRESS_FIELDS, *LINE_KEY)
    )


def newest_versions(addresses: DataFrame) -> DataFrame:
    """Return the latest version of each address from :func:`get_valid_addresses`."""
    return latest_per_key(addresses, ["address_id"], VERSION_COLUMNS)


def version_periods(addresses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history (``valid_from``, ``valid_to``) from :func:`get_valid_addresses`.

    Lines with the same id and timestamp are deduplicated, keeping the last. A line whose
    attributes match the chronologically previous line does not start a new version.
    """
    key = ["address_id"]
    deduplicated = latest_per_key(addresses, [*key, "last_update"], LINE_KEY).select(
        *key,
        F.col("last_update").alias("valid_from"),
        F.struct(*_ATTRIBUTE_FIELDS).alias("content"),
    )
    with_previous = with_lag(
        deduplicated, key, [F.asc("valid_from")], "content", "before"
    )
    changes = with_previous.filter(~F.col("content").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    periods = with_lag(changes, key, [F.desc("valid_from")], "valid_from", "valid_to")
    return periods.select(*key, "valid_from", "valid_to", "content.*")


def addresses_per_country(csv_lines: DataFrame) -> DataFrame:
    """Count current addresses and their distinct cities per country name (null if unmatched)."""
    city_lines = parse_data_lines(csv_lines, "city", ["city_id", "city", "country_id"])
    cities = get_latest_line_per_id(city_lines, "city_id").withColumn(
        "country_id", strict_integer(F.col("country_id"))
    )
    country_lines = parse_data_lines(csv_lines, "country", ["country_id", "country"])
    countries = get_latest_line_per_id(country_lines, "country_id")
    per_country_id = (
        newest_versions(get_valid_addresses(csv_lines))
        .groupBy("city_id")
        .count()
        .join(cities, "city_id", "left")
        .groupBy("country_id")
        .agg(
            F.sum("count").alias("address_count"),
            F.count("city_id").alias("city_count"),
        )
    )
    with_country_name = per_country_id.join(countries, "country_id", "left")
    return sum_by(with_country_name, ["country"], ["address_count", "city_count"])
