"""Strict parsing of JSON response bodies from the sales API."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.evaluation import let

# Response kinds.
RECORDS = "records"
EMPTY = "empty"
END = "end"
ERROR = "error"
UNREADABLE = "unreadable"
ARRAY_PAGE_KINDS = [RECORDS, EMPTY]
PAGE_KINDS = [*ARRAY_PAGE_KINDS, END, ERROR, UNREADABLE]

# Parsing reformats these values: 1.50 becomes 1.5, -0 becomes 0 and [1, 2] becomes [1,2].
_REFORMATTED_VALUE_PATTERN = r":\s*+(-0|-?\d++[.eE]|[\[{])"
_TOKEN_AND_SEPARATOR_PATTERN = (
    r'(?:"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^\s,:\[\]{}"]++)[\s,:]*+'
)

# Limits of Spark's JSON parser on string length, key length, number length and nesting depth.
_MAX_STRING_LENGTH = 20_000_000
_EXCEEDS_PARSER_LIMITS_PATTERN = (
    r'"[^"]{50001,}+"\s*+:|[:,\[]\s*+-?[\d.]{1001}|\A(?:[^\[\]{}]*+[\[{]){1000}'
)


def is_strict_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one standard JSON value; false for null.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text
    is wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return F.try_variant_get(F.try_parse_json(wrapped), "$[1]", "bigint").eqNullSafe(
        sentinel
    )


def reply_kind(body: Column) -> Column:
    """Classify a response body.

    An array is ``records`` or ``empty``. An object is the ``end`` marker if it has a
    ``message`` key and an ``error`` otherwise. Everything else is ``unreadable``.

    A page that looks complete but exceeds Spark's parser limits raises an error. It may be
    valid, and classifying it as unreadable would silently drop its run's remaining records.
    """
    exceeds_limits = (F.length(body) > _MAX_STRING_LENGTH) | body.rlike(
        _EXCEEDS_PARSER_LIMITS_PATTERN
    )
    error_message = F.concat(
        F.lit("a page exceeds the limits of the JSON parser: "), body[1:80]
    )
    limit_check = F.when(
        body.rlike(r"\]\s*+\z") & exceeds_limits, F.raise_error(error_message)
    )
    return (
        F.when(~body.rlike(r"\A\s*[\[{]"), UNREADABLE)
        .when(~is_strict_json(body), limit_check.otherwise(UNREADABLE))
        .when(body.rlike(r"\A\s*\[\s*\]"), EMPTY)
        .when(body.rlike(r"\A\s*\["), RECORDS)
        .when(F.array_contains(F.json_object_keys(body), "message"), END)
        .otherwise(ERROR)
    )


def parse_json_array(body: Column, element_type: str = "variant") -> Column:
    """Parse a JSON array; elements that cannot be cast to ``element_type`` become null."""
    return F.try_variant_get(F.try_parse_json(body), "$", f"array<{element_type}>")


def elements_as_json(body: Column) -> Column:
    """Return each element of a JSON array as a JSON string, preserving key order."""

    def to_json_text(value: Column, text: Column) -> Column:
        needs_quotes = F.schema_of_variant(value) == "STRING"
        return F.when(needs_quotes, F.to_json(value)).otherwise(
            F.coalesce(text, F.lit("null"))
        )

    return F.zip_with(
        parse_json_array(body), F.from_json(body, "array<string>"), to_json_text
    )


def element_keys(body: Column) -> Column:
    """Return the keys of each JSON array element in source order; null for a non-object."""
    return F.transform(_parse_objects(body), lambda fields: F.map_keys(fields))


def objects_as_text(body: Column) -> Column:
    """Parse each element of a JSON array into a map of strings; null for a non-object.

    Strings are decoded; all other values, including nested ones, keep their exact source text.
    Only pages containing a value that parsing would reformat need a second pass.
    """

    def parse_with_raw_values(tokens: Column) -> Column:
        def resolve_value(parsed: Column, subtree: Column) -> Column:
            raw_text = _written(tokens, subtree)
            is_decoded = parsed.isNull() | F.get(
                tokens, subtree.try_cast("int")
            ).startswith('"')
            return F.when(is_decoded, parsed).otherwise(raw_text)

        def restore_raw_values(fields: Column, nodes: Column) -> Column:
            values = F.transform(
                F.map_values(fields), lambda v, i: resolve_value(v, nodes[2 * i + 2])
            )
            return F.map_from_arrays(F.map_keys(fields), values)

        page_nodes = F.from_json(_build_token_index_tree(tokens), "array<string>")
        elements = let(page_nodes, lambda nodes: F.slice(nodes, 2, F.size(nodes) - 2))
        subtrees = F.transform(
            elements, lambda element: F.from_json(element, "array<string>")
        )
        return F.zip_with(_parse_objects(body), subtrees, restore_raw_values)

    tokens = F.regexp_extract_all(body, F.lit(_TOKEN_AND_SEPARATOR_PATTERN), 0)
    raw_objects = let(tokens, parse_with_raw_values)
    return F.when(body.rlike(_REFORMATTED_VALUE_PATTERN), raw_objects).otherwise(
        _parse_objects(body)
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal without a separate Spark call for each element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def _build_token_index_tree(tokens: Column) -> Column:
    """Encode the nesting as JSON arrays of token indices: ``{"a": [7]}`` -> ``[0,1,[2,3,4],5]``."""

    def format_index(token: Column, index: Column) -> Column:
        prefix = F.when(token.rlike(r"\A[\[{]"), ",[").otherwise(",")
        return F.concat_ws("", prefix, index, F.when(token.rlike(r"\A[\]}]"), "]"))

    return F.ltrim(F.array_join(F.transform(tokens, format_index), ""), F.lit(","))


def _written(tokens: Column, subtree: Column) -> Column:
    """Return the source text from the first to the last token index in ``subtree``."""
    first_index = F.regexp_extract(subtree, r"\d+", 0).cast("int")
    last_index = F.regexp_extract(subtree, r"(\d++)\]?\z", 1).cast("int")
    text = F.array_join(
        F.transform(F.sequence(first_index, last_index), lambda i: tokens[i]), ""
    )
    return F.rtrim(text, F.lit(" \t\r\n,"))


def _parse_objects(body: Column) -> Column:
    """Parse a page into maps: in one pass if it has only objects and nulls, else per element."""
    per_element = F.transform(
        elements_as_json(body),
        lambda text: F.when(
            text.startswith("{"), F.from_json(text, "map<string,string>")
        ),
    )
    return F.coalesce(F.from_json(body, "array<map<string,string>>"), per_element)
