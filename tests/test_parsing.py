"""Tests for line parsing. All lines, including the malformed ones, are synthetic test data."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eralens.operators.parsing import count_errors, parse_lines
from eralens.operators.quality import profile_file_quality
from tests.handmade import HEADER, line
from tests.support import assert_same_rows, create_df, collect_rows

# case name: (input line, rejection cause, expected fields)
CASES = {
    "labelled": (
        line(),
        None,
        {"id": "a", "era": "era1", "data_type": "train", "target": 1},
    ),
    "no target": (line(tail=""), None, {"target": None}),
    "trailing comma": (line(tail=","), None, {"target": None}),
    "commas after the target": (line(tail=",1,,"), None, {"target": 1}),
    "negative target": (line(tail=",-7"), None, {"target": -7}),
    "least target": (line(tail=",-2147483648"), None, {"target": -(2**31)}),
    "signed and padded target": (line(tail=",\t+007 "), None, {"target": 7}),
    "blank target": (line(tail=", "), "bad_target", {}),
    "decimal target": (line(tail=",1.0"), "bad_target", {}),
    "sign as target": (line(tail=",-"), "bad_target", {}),
    "point as target": (line(tail=",."), "bad_target", {}),
    "target too large": (line(tail=",2147483648"), "bad_target", {}),
    "target in other digits": (
        line(tail=",\N{ARABIC-INDIC DIGIT ONE}"),
        "bad_target",
        {},
    ),
    "target before a delete": (line(tail=",1\x7f"), "bad_target", {}),
    "target before a next-line": (line(tail=",1\x85"), "bad_target", {}),
    "extra field": (line(tail=",1,9"), None, {"target": None}),
    "junk in extra fields": (line(tail=",x,y,z"), None, {"target": None}),
    "empty field before an extra one": (line(tail=",, "), None, {"target": None}),
    "padding": (
        line("\ta ", "\x00era1\x1f", " 0.25\t"),
        None,
        {"id": "a", "era": "era1"},
    ),
    "hard space is no padding": (line(era="era1\xa0"), None, {"era": "era1\xa0"}),
    "empty keys": (
        line("", " ", data_type=""),
        None,
        {"id": "", "era": "", "data_type": ""},
    ),
    "quotes stay": (line(era='"era1"'), None, {"era": '"era1"'}),
    "quoted comma": (line('"a,b"'), "bad_feature", {}),
    "one feature short": (line(tail="")[:-4], "too_few_fields", {}),
    "last feature empty": (line(tail="")[:-3], "too_few_fields", {}),
    "target read as last feature": (line(tail="")[:-3] + "1", None, {"target": None}),
    "bad later feature": (line(rest="x"), "bad_feature", {}),
    "lenient word after a good one": (line(first="NaN", rest="inf"), "bad_feature", {}),
    "bad feature comes first": (line(first="x", tail=",y"), "bad_feature", {}),
    "header": (HEADER, "bad_feature", {"id": None, "features": None}),
    "blank": ("", "too_few_fields", {}),
    "null": (None, "too_few_fields", {}),
    "only commas": ("," * 60, "too_few_fields", {}),
}

_DECIMAL = re.compile(r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[fFdD]?", re.ASCII)
_HEXADECIMAL = re.compile(
    r"([+-]?0x([\da-f]+\.?[\da-f]*|\.[\da-f]+)p[+-]?\d+)[fd]?", re.A | re.I
)


def parse_number(text):
    """Parse a feature value in plain Python as a reference, returning None if it is invalid."""
    text = text.strip("".join(map(chr, range(33))))
    if re.fullmatch("[+-]?(NaN|Infinity)", text):
        return float(text)
    if match := _DECIMAL.fullmatch(text):
        return float(match[1])
    if match := _HEXADECIMAL.fullmatch(text):
        try:
            return float.fromhex(match[1])
        except OverflowError:
            return -math.inf if text.startswith("-") else math.inf
    return None


def assert_numbers_parse(spark, texts):
    rows = [(index, f"a,b,c,1,{text},0") for index, text in enumerate(texts)]
    parsed = parse_lines(
        create_df(spark, rows, "number int, line_text string"), width=2
    )
    expected = [
        {"number": index, "value": parse_number(text)}
        for index, text in enumerate(texts)
    ]
    assert_same_rows(
        parsed.selectExpr("number", "features[1] AS value"), expected, tolerance=0
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [(name, text) for name, (text, _, _) in CASES.items()]
    parsed = parse_lines(
        create_df(spark, rows, "name string, line_text string").repartition(2)
    )
    return {row["name"]: row for row in collect_rows(parsed)}


@pytest.mark.parametrize("name", CASES)
def test_parsed_line_has_expected_cause_and_fields(outcomes, name):
    _, cause, fields = CASES[name]
    assert outcomes[name]["cause"] == cause
    assert {field: outcomes[name][field] for field in fields} == fields


def test_known_number_formats_match_reference_parser(spark):
    valid = "1 1. .5 4E-4 +1e3 1.5f 2D 0x1.8p-2 0X.8P1d NaN -NaN -Infinity 1e999 1e-999 -0.0".split()
    invalid = [
        "",
        " ",
        *"nan inf -inf infinity NAN NaNf 1_0 0x1A . e5 1e 1ff 1L --1 −1".split(),
    ]
    assert all(parse_number(text) is not None for text in valid)
    assert all(parse_number(text) is None for text in invalid)
    assert_numbers_parse(spark, valid + invalid)


_NUMBER_TOKENS = st.sampled_from(
    [*"019.+-eEpfDx_ \t", "0x", "a", "NaN", "nan", "Infinity", "inf"]
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(_NUMBER_TOKENS, max_size=6).map("".join), min_size=150, max_size=200
    )
)
def test_generated_number_formats_match_reference_parser(spark, texts):
    assert_numbers_parse(spark, texts)


def test_error_counts_are_zero_for_empty_input(spark):
    (counts,) = count_errors(
        parse_lines(create_df(spark, [], "line_text string"))
    ).collect()
    assert tuple(counts) == (0,) * 6


@pytest.mark.parametrize("block_lines", [1, 4, 100])
def test_longest_bad_run_spans_block_boundaries(spark, block_lines):
    files = dict(
        across=".xx.xxxxxxxxxx.x", inside="....xx...x..", ends="xxx...xx", clean=".."
    )
    rows = [
        (path, line_no, "bad" if marker == "x" else line())
        for path, markers in files.items()
        for line_no, marker in enumerate(markers, 1)
    ]
    rows += [("gaps", line_no, "bad") for line_no in (3, 8, 9, 11)]
    parsed = parse_lines(
        create_df(spark, rows, "file_path string, line_no bigint, line_text string")
    )
    runs = dict(
        profile_file_quality(parsed, block_lines)
        .select("file_path", "longest_bad_run")
        .collect()
    )
    assert runs == {"across": 10, "inside": 2, "ends": 3, "clean": 0, "gaps": 2}
