"""Parse the JSON array in each page's ``body`` into one row per element."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.json_text import elements_as_json, objects_as_text
from tillroll.functions.purchases import (
    first_validation_error,
    is_complete,
    parse_purchase_elements,
    typed_record,
)
from tillroll.operators.paging import PAGE


def parse_typed_records(pages: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per element, with ``record_no`` and Purchase fields."""
    return _explode_records(pages).select("*", "record.*").drop("record")


def parse_valid_records(pages: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_typed_records` that satisfy the Purchase schema."""
    records = _explode_records(pages).withColumn(
        "record", evaluate_once(F.col("record"))
    )
    return (
        records.filter(is_complete(F.col("record")))
        .select("*", "record.*")
        .drop("record")
    )


def parse_raw_records(pages: DataFrame) -> DataFrame:
    """Return one row per JSON object, with all its keys and unvalidated values in ``fields``."""
    elements = F.posexplode(objects_as_text(F.col("body"))).alias("position", "fields")
    return (
        pages.select(*PAGE, elements)
        .filter(F.isnotnull("fields"))
        .select(*PAGE, (F.col("position") + 1).alias("record_no"), "fields")
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return each page's valid ``purchases``, keeping ``body`` only if it has invalid elements.

    A load that needs both :func:`checked_purchases` and :func:`invalid_elements` caches
    this result so that fully valid pages are parsed only once.
    """
    records = F.transform(parse_purchase_elements(F.col("body")), typed_record)
    return pages.withColumn("records", evaluate_once(records)).select(
        *PAGE,
        F.filter("records", is_complete).alias("purchases"),
        F.when(~F.forall("records", is_complete), F.col("body")).alias("body"),
    )


def checked_purchases(checked: DataFrame) -> DataFrame:
    """Return the valid records from :func:`validate_pages`, with their feed and request date."""
    return checked.select("feed_id", "request_date", F.inline("purchases"))


def invalid_elements(checked: DataFrame) -> DataFrame:
    """Return invalid elements with the ``field_name`` and ``reason`` of their first error."""
    body = F.col("body")
    element = F.col("item.element")
    items = F.arrays_zip(
        parse_purchase_elements(body).alias("element"),
        elements_as_json(body).alias("text"),
    )
    return (
        checked.filter(body.isNotNull())
        .select(*PAGE, F.posexplode(items).alias("position", "item"))
        .withColumn(
            "fault", evaluate_once(first_validation_error(element, F.col("item.text")))
        )
        .filter(F.isnotnull("fault"))
        .selectExpr(
            *PAGE, "position + 1 AS record_no", "fault.*", "item.text AS raw_record"
        )
    )


def _explode_records(pages: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in pages.columns if name != "body"]
    elements = F.posexplode(parse_purchase_elements(F.col("body"))).alias(
        "position", "element"
    )
    return pages.select(*passthrough_cols, elements).select(
        *passthrough_cols,
        (F.col("position") + 1).alias("record_no"),
        typed_record(F.col("element")).alias("record"),
    )
