"""Test column expressions against Python's standard parsers. Malformed inputs are synthetic."""

import ast
import csv
import io
import json
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df
from tillroll.functions import csv_text, dates, json_text, names
from tillroll.functions.python_literals import literal_page_as_json

EDGE_CASE_TEXT = st.text(st.sampled_from("a1 ,:\"'\\[]{}-.é雲🛒\t"), max_size=8)
SCALARS = st.none() | st.booleans() | st.integers(-(10**30), 10**30) | EDGE_CASE_TEXT
RECORDS = st.dictionaries(EDGE_CASE_TEXT, SCALARS | st.floats(-1e30, 1e30), max_size=4)
PAGES = st.lists(RECORDS | SCALARS | st.lists(SCALARS, max_size=2), max_size=5)
LITERAL_PAGES = st.lists(
    RECORDS | st.dictionaries(st.text(), st.text()) | st.none(), max_size=3
)


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_classifies_response_bodies(spark):
    valid_cases = {
        '\n [{"message": 1}]\r\n': "records",
        "[null]": "records",
        "[[]]": "records",
        " [ \n] ": "empty",
        '{"message": null}': "end",
        '{"m\\u0065ssage": 1}': "end",
        '{"Message": 1, "error": {"message": 1}}': "error",
        "{}": "error",
    }
    lenient_json = [
        "[NaN]",
        "[1,]",
        "['a']",
        '["a\nb"]',
        "[01]",
        "/**/[]",
        "\ufeff[]",
        "\f[]",
    ]
    trailing_text = ["[1] x", "[1][2]", "[1]]", "[1],[2]", "[1],2]", '{"message": 1}}']
    other_invalid = [None, "", " ", "<html>", "null", "7", '"[]"', '[{"a": 1}', '["']
    invalid_cases = dict.fromkeys(
        lenient_json + trailing_text + other_invalid, "unreadable"
    )
    assert_evaluates_to(spark, json_text.reply_kind, valid_cases | invalid_cases)


@given(
    st.lists(
        st.tuples(PAGES, st.integers(0, 40), EDGE_CASE_TEXT), min_size=30, max_size=60
    )
)
def test_json_validation_matches_python_on_corrupt_pages(spark, corruptions):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    bodies = [
        json.dumps(page)[:length] + suffix for page, length, suffix in corruptions
    ]
    assert evaluate(spark, json_text.is_strict_json, bodies) == list(
        map(is_valid_json, bodies)
    )


@given(st.lists(PAGES, min_size=30, max_size=60))
def test_array_elements_preserve_values_and_key_order(spark, pages):
    bodies = list(map(json.dumps, pages))
    json_elements = evaluate(spark, json_text.elements_as_json, bodies)
    assert [list(map(json.loads, page)) for page in json_elements] == pages
    assert evaluate(spark, json_text.element_keys, bodies) == [
        [list(item) if isinstance(item, dict) else None for item in page]
        for page in pages
    ]


@given(st.lists(PAGES, min_size=30, max_size=60))
def test_object_values_are_extracted_as_raw_text(spark, pages):
    def stringify_values(record):
        return {
            k: v if isinstance(v, str | None) else json.dumps(v)
            for k, v in record.items()
        }

    assert evaluate(spark, json_text.objects_as_text, map(json.dumps, pages)) == [
        [stringify_values(item) if isinstance(item, dict) else None for item in page]
        for page in pages
    ]


def test_numbers_and_nested_values_preserve_formatting(spark):
    raw_values = {
        "a": "1.50",
        "b": "1E+2",
        "c": "-0",
        "d": '[1e2,\n "x]" , {}]',
        "e": '{"a": 1.50 }',
    }
    fields = ", ".join(f'"{key}" : {value} ' for key, value in raw_values.items())
    body = f' [{{{fields}, "f": "\\"1.0", "g": "[1, 2]", "h": null}}, 3.0, [4], {{}}, null]'
    expected = [
        raw_values | {"f": '"1.0', "g": "[1, 2]", "h": None},
        None,
        None,
        {},
        None,
    ]
    assert evaluate(spark, json_text.objects_as_text, [body]) == [expected]


@pytest.mark.parametrize(
    ("opening", "filling", "length", "closing"),
    [
        ('["', "x", 21_000_000, '"]'),
        ("[", "7", 1001, "]"),
        ('[{"', "k", 50_001, '": 1}]'),
    ],
)
def test_page_exceeding_parser_limits_raises(spark, opening, filling, length, closing):
    truncated_body = opening + filling * length
    assert evaluate(spark, json_text.reply_kind, [truncated_body]) == ["unreadable"]
    with pytest.raises(Exception, match="exceeds the limits"):
        evaluate(spark, json_text.reply_kind, [truncated_body + closing])


def test_large_pages_and_values_are_not_truncated(spark):
    page = [{"note": '\\"' * 50_000}, *[{"note": "x"}] * 20_000, {"price": 1.5}]
    (objects,) = evaluate(spark, json_text.objects_as_text, [json.dumps(page)])
    assert objects == [*page[:-1], {"price": "1.5"}]
    (fields,) = evaluate(spark, csv_text.csv_fields, ['1,"' + 'a""' * 50_000 + '",2'])
    assert fields == ["1", 'a"' * 50_000, "2"]


@given(
    st.lists(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6), min_size=30, max_size=60)
)
def test_csv_fields_round_trip_with_python_csv_writer(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    fields = evaluate(spark, csv_text.csv_fields, buffer.getvalue().split("\n")[:-1])
    assert fields == [[field or None for field in row] for row in rows]


def test_strict_numeric_and_boolean_parsing(spark):
    invalid_integers = dict.fromkeys(
        [" 7", "7 ", "7.0", "1e3", "n/a", "", str(2**63), None]
    )
    assert_evaluates_to(
        spark, csv_text.strict_integer, {"+007": 7, "-1": -1} | invalid_integers
    )
    invalid_numbers = dict.fromkeys(["NaN", "Infinity", "1d", " 1", "0x1p3", "."])
    assert_evaluates_to(
        spark,
        csv_text.strict_number,
        {"-.5": -0.5, "2.": 2.0, "1e2": 100.0} | invalid_numbers,
    )
    assert_evaluates_to(
        spark, csv_text.strict_boolean, {"TRUE": True, "False": False, "t": None}
    )


def test_strict_date_and_timestamp_parsing(spark):
    invalid_dates = [
        "2022-02-30",
        "2022-8-9",
        "2022-08-09 ",
        "2022-08-09\n",
        "0000-01-01",
        "2022",
    ]
    date_cases = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid_dates)
    assert_evaluates_to(spark, dates.strict_date, date_cases)
    timestamp_cases = {
        "2022-03-12 21:30:00.000001 -05:00": datetime(2022, 3, 13, 2, 30, 0, 1),
        "2022-01-20 07:00:00.000000": None,
        "2022-01-20 25:00:00.000000 +00:00": None,
        "2022-01-20 07:00:00.000000 +99:00": None,
    }
    assert_evaluates_to(spark, dates.strict_utc_time, timestamp_cases)


def test_timestamp_rounding_ignores_dst(spark):
    dst_gap_ts = datetime(2022, 3, 13, 2, 59, 59, 999999)
    floor_cases = {dst_gap_ts: datetime(2022, 3, 13, 2, 30)}
    assert_evaluates_to(
        spark, lambda ts: dates.floor_timestamp(ts, 30), floor_cases, "timestamp_ntz"
    )
    midnight_cases = {
        datetime(2022, 3, 13): date(2022, 3, 13),
        dst_gap_ts: date(2022, 3, 14),
        None: None,
    }
    assert_evaluates_to(spark, dates.next_midnight, midnight_cases, "timestamp_ntz")


def test_name_normalization_only_changes_spaces_and_ascii_uppercase(spark):
    assert_evaluates_to(
        spark,
        names.plain_form,
        {"  ANN   É\t Lee ": "ann É\t lee", " ": "", None: None},
    )


def repair_and_parse(spark, bodies):
    return [
        text and json.loads(text)
        for text in evaluate(spark, literal_page_as_json, bodies)
    ]


@given(st.lists(LITERAL_PAGES, min_size=30, max_size=60))
def test_literal_repair_preserves_values(spark, pages):
    bodies = [f"\n {serialize(page)}" for page in pages for serialize in (repr, ascii)]
    assert repair_and_parse(spark, bodies) == [
        ast.literal_eval(body.strip()) for body in bodies
    ]


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_literal_repair_handles_python_escapes_and_numbers(spark):
    bodies = [
        r"""[{'a': '\a\b\f\n\r\t\v\\\'\"\0\101\1011\x41é\U0001f6d2\d\/ \\x41'}]""",
        "[{u'a' : \"it's\\\n None\t\", 'b': -1., 'c': +.5e3, 'd': True,} , None, ]",
        repr([{"long": "\\'" * 30_000}] + [{}] * 30_000),
    ]
    assert repair_and_parse(spark, bodies) == list(map(ast.literal_eval, bodies))


def test_literal_repair_returns_null_for_unsupported_input(spark):
    bodies = [
        None,
        "",
        "[{'a': 1}",
        "{'a': 1}",
        "[{'a': [1]}]",
        "[{1: 2}]",
        "[1]",
        "[print(1)]",
    ]
    bodies += [
        "[\0]",
        "[,]",
        "[{} {}]",
        "[{'a': 007}]",
        "[{'a': null}]",
        "[{'a': 'b\nc'}]",
    ]
    bodies += [
        r"[{'a': '\x4'}]",
        r"[{'a': '\u12'}]",
        r"[{'a': '\U00110000'}]",
        "[{'a': inf}]",
    ]
    assert repair_and_parse(spark, bodies) == [None] * len(bodies)
