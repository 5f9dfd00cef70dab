import csv
import io
import random

import pytest
from pyspark.sql.functions import transform

from regiometer.functions.csv_text import (
    parse_csv_fields,
    parse_csv_header,
    split_csv_records,
    get_field_by_name,
)
from tests.support import evaluate


def parse_csv_texts(spark, texts, separator=";"):
    records = transform(
        split_csv_records("t", separator),
        lambda record: parse_csv_fields(record, separator),
    )
    return evaluate(spark, records, "t string", texts)


@pytest.mark.parametrize("separator", [";", ","])
def test_parsing_matches_stdlib_csv_on_random_text(spark, separator):
    rng = random.Random(3)
    fragments = ['"', '"', '""', ";", ",", "\n", "\r\n", "\\", " ", "a", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    expected = [
        [
            record
            for record in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
            if record
        ]
        for text in texts
    ]
    assert parse_csv_texts(spark, texts, separator) == expected
    headers = evaluate(spark, parse_csv_header("t", separator), "t string", texts)
    assert headers == [records[0] if records else None for records in expected]


def test_strips_only_leading_byte_order_mark(spark):
    texts = ['\ufeff"a;b";c\n\ufeffd', "\ufeff", "\ufeff\r\n\na"]
    assert parse_csv_texts(spark, texts) == [[["a;b", "c"], ["\ufeffd"]], [], [["a"]]]


def test_long_fields_and_records_are_not_truncated(spark):
    field = 'x"";\n' * 200_000
    (records,) = parse_csv_texts(spark, [f'"{field}"' + ";y" * 50_000])
    assert records == [[field.replace('""', '"'), *["y"] * 50_000]]


def test_get_field_by_name_uses_first_duplicate_header(spark):
    cases = [
        (["a", "b", "b"], ["1", "2", "3"]),
        (["a", "b"], ["1"]),
        (["a"], ["1"]),
        (["b"], [""]),
    ]
    actual = evaluate(
        spark,
        get_field_by_name("b", "h", "f"),
        "h array<string>, f array<string>",
        cases,
    )
    assert actual == ["2", None, None, None]
