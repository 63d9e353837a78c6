"""Parsing and schema validation of the Purchase records in a page."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.json_text import parse_json_array
from tillroll.schemas import PURCHASE_FIELDS, PURCHASE_TYPES

# The variant type that a JSON value must have for each declared field type.
_JSON_TYPES = {"string": "STRING", "int": "BIGINT"}


def parse_purchase_elements(
    body: Column, field_names: Sequence[str] = PURCHASE_FIELDS
) -> Column:
    """Parse a page's elements into structs of variant fields; null for a non-object."""
    fields = ", ".join(f"{name}: variant" for name in field_names)
    return parse_json_array(body, f"struct<{fields}>")


def get_typed_field(element: Column, field_name: str) -> Column:
    """Return a field's value, or null on a type mismatch (e.g. the string ``"310"`` as a price)."""
    data_type = PURCHASE_TYPES[field_name]
    type_matches = F.schema_of_variant(element[field_name]) == _JSON_TYPES[data_type]
    return F.when(type_matches, element[field_name].try_cast(data_type))


def price_total(body: Column) -> Column:
    """Sum a page's prices, ignoring any that are not 32-bit integers."""
    return F.aggregate(
        parse_purchase_elements(body, ["price"]),
        F.lit(0).cast("bigint"),
        lambda total, element: total
        + F.coalesce(get_typed_field(element, "price"), F.lit(0)),
    )


def typed_record(element: Column) -> Column:
    """Build a struct by applying :func:`get_typed_field` to every Purchase field."""
    return F.struct(
        *(get_typed_field(element, name).alias(name) for name in PURCHASE_FIELDS)
    )


def is_complete(record: Column) -> Column:
    """Return whether a :func:`typed_record` has no null fields, as the Purchase schema requires."""
    return reduce(and_, (record[name].isNotNull() for name in PURCHASE_FIELDS))


def first_validation_error(element: Column, element_json: Column) -> Column:
    """Return the ``field_name`` and ``reason`` of an element's first error; null if it is valid."""
    error = F.when(element.isNull(), _make_error_struct(None, F.lit("not_object")))
    for name in PURCHASE_FIELDS:
        reason = _field_error_reason(element[name], name, element_json)
        error = error.when(
            get_typed_field(element, name).isNull(), _make_error_struct(name, reason)
        )
    return error


def _make_error_struct(field_name: str | None, reason: Column) -> Column:
    return F.struct(
        F.lit(field_name).cast("string").alias("field_name"), reason.alias("reason")
    )


def _field_error_reason(value: Column, field_name: str, element_json: Column) -> Column:
    reason = F.when(value.isNull(), "missing").when(F.is_variant_null(value), "null")
    if PURCHASE_TYPES[field_name] == "int":
        # Very large integers and fractions both parse as decimals, so check the JSON text.
        digits_only = F.get_json_object(element_json, f"$.{field_name}").rlike(
            r"\A-?\d+\z"
        )
        reason = reason.when(
            (F.schema_of_variant(value) != "STRING") & digits_only, "out_of_range"
        )
    return reason.otherwise("wrong_type")
