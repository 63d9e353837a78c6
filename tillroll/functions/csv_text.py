"""CSV line splitting, formatting and strict value parsing. Whitespace is never trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_AFTER_COMMA_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, with empty fields as null.

    Unlike ``from_csv``, this needs no schema and preserves the actual field count.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    fields = F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def format_csv_line(fields: Column) -> Column:
    """Format a string array as a CSV record, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",", "")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )


def strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer. Return null if invalid or it overflows ``data_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def strict_number(text: Column) -> Column:
    """Parse a decimal number. Return null for invalid text, including ``NaN`` and ``Infinity``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def strict_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Return null for anything else."""
    return F.when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean"))
