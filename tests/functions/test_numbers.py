import math

import pytest
from pyspark.errors import SparkRuntimeException

from regiometer.functions import ratios
from regiometer.functions.numbers import (
    finite_or_null,
    parse_decimal_comma,
    parse_int_or_default,
    parse_number,
)
from tests.support import evaluate

INVALID_NUMBERS = [
    "2,9",
    ".",
    "-",
    "",
    " ",
    "1d",
    "1f",
    "NaN",
    "Infinity",
    "0x10",
    "1e",
    "1 2",
    "5\n",
]


def test_parse_number_accepts_sign_decimal_point_exponent_and_spaces(spark):
    cases = {" 2.5 ": 2.5, "+7": 7, "-.5": -0.5, "5.": 5, "1e3": 1000, "1.5E-2": 0.015}
    assert evaluate(spark, parse_number("t"), "t string", cases) == list(cases.values())


@pytest.mark.parametrize("data_type", ["double", "bigint", "int"])
def test_parse_number_returns_null_for_invalid_input(spark, data_type):
    texts = [*INVALID_NUMBERS, "\t5", "٣", "1e999", None]
    assert evaluate(spark, parse_number("t", data_type), "t string", texts) == [
        None
    ] * len(texts)


def test_integer_parsing_truncates_toward_zero_without_precision_loss(spark):
    cases = {
        "2.9": 2,
        "-2.9": -2,
        "1e2": 100,
        "9007199254740993": 2**53 + 1,
        str(2**63): None,
    }
    assert evaluate(spark, parse_number("t", "bigint"), "t string", cases) == list(
        cases.values()
    )
    assert evaluate(spark, parse_number("t", "int"), "t string", ["3e9", "2021.0"]) == [
        None,
        2021,
    ]


def test_strict_parsing_raises_on_invalid_input_but_allows_null(spark):
    strict_expr = parse_number("t", strict=True)
    assert evaluate(spark, strict_expr, "t string", ["4", None]) == [4, None]
    with pytest.raises(SparkRuntimeException, match="not a number: 4,5"):
        spark.createDataFrame([("4,5",)], "t string").select(strict_expr).collect()


def test_suppressed_cells_fall_back_to_default(spark):
    cells = ["51", ".", None, "2,9"]
    assert evaluate(spark, parse_int_or_default("t"), "t string", cells) == [
        51,
        0,
        0,
        0,
    ]
    assert evaluate(spark, parse_int_or_default("t", None), "t string", cells[:2]) == [
        51,
        None,
    ]


def test_parse_decimal_comma_accepts_comma_or_point(spark):
    texts = ["2,5", "2.5", "1.000,5", "Nee"]
    assert evaluate(spark, parse_decimal_comma("t"), "t string", texts) == [
        2.5,
        2.5,
        None,
        None,
    ]


def test_non_finite_values_become_null(spark):
    values = [1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null("v"), "v double", values) == [
        1e308,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("ratio", "a", "b", "expected"),
    [
        (ratios.abs_ratio_percent, -6920, 296021, 2.3376719894872324),
        (ratios.per_thousand, 854.14, 277748, 3.075233665048893),
        (ratios.gap_percent, 90, 120, -25),
        (ratios.percent_of, 1, 16, 6.25),
    ],
)
def test_ratios_divide_before_scaling_and_return_null_for_zero_divisor(
    spark, ratio, a, b, expected
):
    inputs = [(a, b), (a, 0), (a, None)]
    assert evaluate(spark, ratio("a", "b"), "a double, b double", inputs) == [
        expected,
        None,
        None,
    ]


def test_fraction_to_percent_returns_absolute_or_signed_value(spark):
    assert evaluate(spark, ratios.fraction_to_percent("v"), "v double", [-0.044]) == [
        0.044 * 100
    ]
    assert evaluate(
        spark, ratios.fraction_to_percent("v", False), "v double", [-0.25]
    ) == [-25]


def test_percent_strings_are_not_rescaled(spark):
    cases = {
        "-0.25": 25,
        "-4.4%": 4.4,
        " 3 % ": 3,
        "%": None,
        "4%%": None,
        "1e308": None,
    }
    assert evaluate(spark, ratios.rate_cell_percent("t"), "t string", cases) == list(
        cases.values()
    )
