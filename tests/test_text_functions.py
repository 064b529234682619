"""Tests for type conversion, record and field splitting, and name parsing. All malformed inputs are synthetic."""

import random
from datetime import date
from decimal import Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, CharType, DataType

from lakewright.functions import delimited
from lakewright.functions.conversion import convert_text, parse_utc_timestamp
from lakewright.functions.json_text import is_valid_json
from lakewright.functions.names import decode_object_key, derive_table_name
from lakewright.schemas import BIGINT, BOOLEAN, DATE, INT, PRICE, TIMESTAMP
from tests import brute_force
from tests.support import parse_timestamp, evaluate


@pytest.fixture
def text(spark) -> Column:
    return col("text")


def random_texts(tokens: list[str], count: int = 1500) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            INT,
            {"7": 7, "+007": 7, "-2147483648": -(2**31)},
            ["", " 7", "7\n", "7.0", "1e3", "٣", "2147483648"],
        ),
        (
            BIGINT,
            {"0" * 40 + "1": 1, "9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "+", "1L"],
        ),
        (
            PRICE,
            {
                "1.005": Decimal("1.01"),
                "-2.345": Decimal("-2.35"),
                "99999999.994": Decimal("99999999.99"),
            },
            ["99999999.995", ".5", "5.", "1,5", "1e2", "NaN"],
        ),
        (BOOLEAN, {"true": True, "FALSE": False}, ["t", "1", "no", " true"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-1-2", "1/2/2024", "0000-01-01"],
        ),
        (
            TIMESTAMP,
            {
                "2024-03-10 02:30:00": parse_timestamp("2024-03-10 02:30"),
                "2024-03-10T23:59:59": parse_timestamp("2024-03-10 23:59:59"),
            },
            [
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10 02:30:00.5",
            ],
        ),
        (CharType(3), {"M": "M  ", "": "   ", "😀😀😀": "😀😀😀"}, ["four", "M   "]),
    ],
    ids=lambda value: value.simpleString() if isinstance(value, DataType) else "",
)
def test_convert_text_parses_strictly(spark, text, data_type, readable, unreadable):
    values = evaluate(
        spark, convert_text(text, data_type), [*readable, *unreadable, None]
    )
    assert values == [*readable.values(), *[None] * (len(unreadable) + 1)]


def test_month_first_dates(spark, text):
    samples = [
        "1/2/1990",
        "01/02/1990",
        "1990-01-02",
        "13/1/1990",
        "2/30/1990",
        "1/2/90",
    ]
    parsed_dates = evaluate(
        spark, convert_text(text, DATE, month_first_dates=True), samples
    )
    assert parsed_dates == [date(1990, 1, 2)] * 3 + [None] * 3


def test_convert_text_rejects_unsupported_types(text):
    with pytest.raises(ValueError, match="array<int>"):
        convert_text(text, ArrayType(INT))


def test_parse_utc_timestamp(spark, text):
    samples = [
        "2024-03-10T02:30:00.250Z",
        "2024-03-10T02:30:00Z",
        "2024-02-30T00:00:00.000Z",
    ]
    assert evaluate(spark, parse_utc_timestamp(text), samples) == [
        parse_timestamp("2024-03-10 02:30:00.250"),
        None,
        None,
    ]


def test_split_lines(spark, text):
    samples = random_texts(["a", '"', "\n", "\r", "\r\n", "é"])
    assert evaluate(spark, delimited.lines(text), samples) == [
        brute_force.lines(sample) for sample in samples
    ]


def test_split_quoted_records(spark, text):
    samples = random_texts(["a", '"', '""', ",", "\n", "\r", "\r\n"])
    expected = [brute_force.split_csv_records(sample) for sample in samples]
    assert evaluate(spark, delimited.split_quoted_records(text), samples) == expected


def test_split_quoted_fields(spark, text):
    samples = [
        sample
        for sample in random_texts(["a", '"', '""', ",", "\n", "\\", "$1"])
        if sample.count('"') % 2 == 0
    ]
    expected = [brute_force.split_csv_fields(sample) for sample in samples]
    assert evaluate(spark, delimited.split_quoted_fields(text), samples) == expected


def test_split_plain_fields(spark, text):
    assert evaluate(spark, delimited.split_plain_fields(text), [r'"a,b",,\N,\\N']) == [
        ['"a', 'b"', "", None, r"\\N"]
    ]


def test_split_backslash_fields(spark, text):
    assert evaluate(
        spark, delimited.split_backslash_fields(text), [r'"a,\"b\"",,"",c\d,"e\\"']
    ) == [['a,"b"', "", "", r"c\d", "e\\"]]


def test_long_values_do_not_cause_stack_overflow(spark, text):
    value = 'a,"\n' * 200_000
    record = '1,"' + value.replace('"', '""') + '"'
    fields = delimited.split_quoted_fields(delimited.split_quoted_records(text)[0])
    assert evaluate(spark, fields, [record + "\r\n"]) == [["1", value]]


def test_derive_table_name_from_file_name(spark, text):
    table_by_file_name = {
        "Product_Subcategories_20230611.csv": "product_subcategories",
        "Sales.csv": "sales",
        "sales_products_1.csv": "sales_products",
        "SALES.CSV_2.csv.tmp": "sales",
        "_1.csv": "",
    }
    assert evaluate(spark, derive_table_name(text), table_by_file_name) == list(
        table_by_file_name.values()
    )


def test_object_keys_are_url_decoded(spark, text):
    tokens = "a + % %2 %2B %25 %C3 %a9 %E2%82 %AC %ED %A0 %80 %F0%9F %FF é".split()
    keys = random_texts(tokens)
    assert evaluate(spark, decode_object_key(text), keys) == [
        unquote_plus(key) for key in keys
    ]


def test_json_must_be_exactly_one_value(spark, text):
    valid = ["{}", ' {"a": [1, null]}\n', "null", "3", '"text"', "[]"]
    invalid = [
        "",
        " ",
        '{"a": 1',
        "{}{}",
        "{} x",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '1,"2"',
        "{}]",
    ]
    assert evaluate(spark, is_valid_json(text), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)
