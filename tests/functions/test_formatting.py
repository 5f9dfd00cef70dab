import math
import random
import re
import struct
from decimal import Decimal

from regiometer.functions.formatting import format_count, format_decimal_comma
from tests.support import evaluate


def test_full_precision_examples(spark):
    cases = {12.0: "12,0", 0.00015: "0,00015", -1e7: "-10000000,0", -0.0: "0,0"}
    cases |= {
        1.516516096461674e-4: "0,0001516516096461674",
        2e23: "2" + "0" * 23 + ",0",
    }
    cases |= dict.fromkeys([math.nan, math.inf, -math.inf, None])
    assert evaluate(spark, format_decimal_comma("v"), "v double", cases) == list(
        cases.values()
    )


def test_doubles_round_trip_without_excess_digits(spark):
    rng = random.Random(7)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000))
    values = [value for value in random_doubles if math.isfinite(value)]
    values += [
        float(f"{rng.randrange(10**n)}e{e}")
        for n in range(1, 18)
        for e in range(-30, 30)
    ]
    values += [2.0**power for power in range(-1074, 1024)]
    texts = evaluate(spark, format_decimal_comma("v"), "v double", values)
    for value, text in zip(values, texts):
        assert re.fullmatch(r"-?(0|[1-9]\d*),(0|\d*[1-9])", text)
        assert float(text.replace(",", ".")) == value
        n_digits = len(text.replace(",", "").strip("-0"))
        min_digits = len(Decimal(repr(value)).normalize().as_tuple().digits)
        assert n_digits <= (min_digits if min_digits <= 15 else 17), (value, text)


def test_one_decimal_place_rounds_exact_value_half_to_even(spark):
    values = [6.25, 0.35, 59.0, 1234567.75, -2.25, 0.05, 0.15]
    values += [part / whole * 100 for whole in range(1, 120) for part in range(whole)]
    expected = [f"{value:.1f}".replace(".", ",") for value in values]
    assert evaluate(spark, format_decimal_comma("v", 1), "v double", values) == expected


def test_rounded_zero_has_no_sign(spark):
    assert (
        evaluate(spark, format_decimal_comma("v", 1), "v double", [-0.04, -0.0])
        == ["0,0"] * 2
    )


def test_format_count_omits_decimals_for_integers(spark):
    texts = evaluate(spark, format_count("v"), "v double", [1020.0, -3.0, 2.05, None])
    assert texts == ["1020", "-3", "2,05", None]
