"""Convert pages that were serialized as Python literals to JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.evaluation import let

_STRING_PATTERN = r"""u?(?:'(?:[^'\\\r\n\x00]++|\\.)*+'|"(?:[^"\\\r\n\x00]++|\\.)*+")"""
_NUMBER_PATTERN = r"[+-]?(?:(?:0|[1-9]\d*+)(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_FIELD_PATTERN = rf"{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|None|True|False)"
_RECORD_PATTERN = rf"\{{\s*+(?:{_FIELD_PATTERN}\s*+(?:,\s*+|(?=\}})))*+\}}"
_PAGE_PATTERN = (
    rf"(?s)\A\s*+\[\s*+(?:(?:None|{_RECORD_PATTERN})\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"
)
# Whitespace and trailing commas are not matched as tokens, so they are dropped.
_TOKEN_PATTERN = rf"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}|None|True|False|[\[\]{{}}:]|,(?!\s*+[\]}}])"
_STRING_PART_PATTERN = (
    r"(?s)[^\\]++|\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8}|[0-7]{1,3}|.)"
)

# JSON equivalents of Python's constants and single-character escape sequences.
_CONSTANTS = {"None": "null", "True": "true", "False": "false"}
_ESCAPES = {r"\a": r"\u0007", r"\v": r"\u000b", r"\'": "'", "\\\n": ""}


def literal_page_as_json(body: Column) -> Column:
    """Convert a complete Python list of flat records to strict JSON; null for any other input.

    The text is translated token by token, never evaluated. All ``repr`` output for such a
    list is supported, but other literal syntax, such as ``0x1F``, is not.
    """
    json_text = F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit(_TOKEN_PATTERN), 0), _token_to_json
        ),
        "",
    )
    # Incomplete escape sequences pass through unchanged, so the parser rejects the page.
    validated_json = let(
        json_text, lambda text: F.when(F.try_parse_json(text).isNotNull(), text)
    )
    return F.when(body.rlike(_PAGE_PATTERN), validated_json)


def _token_to_json(token: Column) -> Column:
    content = F.regexp_replace(token, r"""\Au?['"]|['"]\z""", "")
    parts = F.transform(
        F.regexp_extract_all(content, F.lit(_STRING_PART_PATTERN), 0),
        _string_part_to_json,
    )
    zero_padded = F.regexp_replace(
        F.regexp_replace(token, r"(?<!\d)\.", "0."), r"\.(?!\d)", ".0"
    )
    return (
        F.when(F.length(token) == 1, token)
        .when(
            token.rlike(r"""\Au?['"]"""),
            F.format_string('"%s"', F.array_join(parts, "")),
        )
        .when(token.isin(list(_CONSTANTS)), _lookup_replacement(token, _CONSTANTS))
        .otherwise(F.ltrim(zero_padded, F.lit("+")))
    )


def _string_part_to_json(part: Column) -> Column:
    hex_code_point = F.conv(F.substring(part, 3, 8), 16, 10).cast("long")
    octal_code_point = F.conv(F.substring(part, 2, 3), 8, 10).cast("long")
    escaped_text = F.regexp_replace(F.to_json(F.array(part)), r'\A\["|"\]\z', "")
    return (
        F.when(part.rlike(r"\A\\[xU]."), _escape_code_point(hex_code_point))
        .when(part.rlike(r"\A\\[0-7]"), _escape_code_point(octal_code_point))
        .when(part.rlike(r'\A\\[bfnrt"\\uxUN]'), part)
        .otherwise(F.coalesce(_lookup_replacement(part, _ESCAPES), escaped_text))
    )


def _escape_code_point(code_point: Column) -> Column:
    offset = code_point - 0x10000
    surrogates = 0xD800 + F.shiftright(offset, 10), 0xDC00 + offset % 0x400
    return (
        F.when(offset < 0, F.format_string(r"\u%04x", code_point))
        .when(code_point <= 0x10FFFF, F.format_string(r"\u%04x\u%04x", *surrogates))
        .otherwise(r"\U")
    )


def _lookup_replacement(text: Column, replacements: dict[str, str]) -> Column:
    return F.map_from_arrays(
        F.lit(list(replacements)), F.lit(list(replacements.values()))
    )[text]
