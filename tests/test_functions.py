"""Edge-case tests for scalar SQL expressions."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.functions import numbers, paths, text


def assert_expression_results(spark, schema: str, expression: str, cases: dict) -> None:
    rows = [value if isinstance(value, tuple) else (value,) for value in cases]
    actual = [
        row[0]
        for row in spark.createDataFrame(rows, schema)
        .coalesce(1)
        .selectExpr(expression)
        .collect()
    ]
    assert dict(zip(cases, actual)) == cases


def test_formatted_numbers_are_stripped_and_parsed(spark):
    expression = numbers.finite(numbers.to_number(numbers.strip_number_format("x")))
    valid = {
        "$1,234": 1234,
        "$ 1,2 34.50": 1234.5,
        "65.25%": 65.25,
        "-$7": -7,
        "1e+05": 1e5,
        "1\r\n2": 12,
        ".5": 0.5,
    }
    invalid = [
        "(12)",
        "n/a",
        "1d",
        "1f",
        "$",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1\xa0",
        "1.2.3",
        "e",
        "--1",
        None,
    ]
    assert_expression_results(
        spark, "x string", expression, valid | dict.fromkeys(invalid)
    )


def test_rounds_half_to_even_despite_floating_point_error(spark):
    cases = {
        2.5: 2,
        3.5: 4,
        -2.5: -2,
        2.5000000001: 2,
        3.4999999999: 4,
        2.50001: 3,
        None: None,
    }
    assert_expression_results(spark, "x double", numbers.to_whole("x"), cases)


def test_formats_numbers_without_scientific_notation(spark):
    cases = {
        12.0: "12",
        1e-4: "0.0001",
        -1e-5: "0",
        1234567890.5: "1234567890.5",
        0.03125: "0.0312",
        None: "NA",
    }
    assert_expression_results(spark, "x double", numbers.number_text("x"), cases)


def test_percentage_with_zero_denominator_is_infinite_or_null(spark):
    cases = {
        (1.0, 4.0): 25,
        (2.0, 0.0): math.inf,
        (-2.0, 0.0): -math.inf,
        (0.0, 0.0): None,
        (1.0, None): None,
    }
    assert_expression_results(
        spark, "part double, whole double", numbers.percent_of("part", "whole"), cases
    )


def test_pad_key_does_not_truncate(spark):
    assert_expression_results(
        spark,
        "x string",
        text.pad_key("x", 3),
        {"10": "010", "1234": "1234", "é": "00é", None: None},
    )


def test_only_the_first_occurrence_is_replaced(spark):
    cases = {
        "a county b county": "a b county",
        "state": "state",
        " countyline": "line",
        None: None,
    }
    assert_expression_results(
        spark, "x string", text.replace_first("x", " county"), cases
    )


def test_is_one_of_returns_false_for_null(spark):
    assert_expression_results(
        spark,
        "x string",
        text.is_one_of("x", ["Min"]),
        {"Min": True, "min": False, None: False},
    )


def test_extracts_path_parent_base_name_and_depth(spark):
    parts = f"array({paths.parent_path('x')}, {paths.base_name('x')}, string({paths.depth('x')}))"
    assert_expression_results(
        spark,
        "x string",
        parts,
        {"a/b/c": ["a/b", "c", "3"], "a//": ["a/", "", "3"], "a": ["", "a", "1"]},
    )


def test_year_folders_keep_leading_zeros(spark):
    assert_expression_results(
        spark,
        "x int",
        paths.year_folder("x"),
        {2012: "asr_1112", 2000: "asr_9900", 2010: "asr_0910"},
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), min_size=10, max_size=20))
def test_quoted_strings_round_trip(spark, texts):
    texts = [*texts, "it's", "back\\slash\\", "${java.home}", "100\\%", "-- /* x"]
    assert (
        spark.range(1)
        .selectExpr(f"array({text.comma_separated(map(text.quote, texts))})")
        .first()[0]
        == texts
    )
