"""Formatting and normalization of person names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the two name columns with a space, treating nulls as empty strings."""
    return F.concat(
        F.coalesce(first_name_col, F.lit("")),
        F.lit(" "),
        F.coalesce(last_name_col, F.lit("")),
    )


def plain_form(name: Column) -> Column:
    """Normalize a name: lowercase ASCII letters, trim spaces and collapse repeated spaces."""
    lowercased = F.translate(name, ascii_uppercase, ascii_lowercase)
    return F.regexp_replace(F.trim(lowercased), " {2,}", " ")
