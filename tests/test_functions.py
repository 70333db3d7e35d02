"""Tests for column expressions. The malformed numbers, dates, CSV and JSON are synthetic."""

import contextlib
import csv
import datetime as dt
import decimal
import io
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import floor_div, fraction_sort_key, safe_divide
from beatbook.functions.conversions import (
    canonical,
    to_boolean,
    to_double,
    to_text,
    to_timestamp,
    to_whole_number,
)
from beatbook.functions.csv_text import field_count, split_record
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.functions.periods import epoch_micros, from_epoch_micros, previous_month
from tests.support import make_df

_EVENING_TIMESTAMP = dt.datetime(2024, 3, 9, 21, 30)

CONVERSIONS = {
    to_text: {"": None, " ": " ", " a ": " a "},
    canonical: {" theft ": "THEFT", "straße": "STRASSE", "\ttheft": "\tTHEFT"},
    to_whole_number: {
        **{
            "012": 12,
            " 12 ": 12,
            "+7": 7,
            "7.": 7,
            "3.5": 4,
            "-3.5": -4,
            ".5": 1,
            "3.4999999999999999999": 3,
        },
        **{"1e3": 1000, "25E-1": 3, "0e99": 0, "1e-999999999": 0, "0" * 50 + "1": 1},
        **{
            "1e2147483647": None,
            "12e2147483646": None,
            "1e99999999999": None,
            "0.0e2147483647": 0,
            "1e0000001": 10,
        },
        **{"9223372036854775807": 2**63 - 1, "-9223372036854775808.4": -(2**63)},
        **dict.fromkeys(
            (
                "9223372036854775807.5",
                "1e99",
                "",
                " ",
                ".",
                "1e",
                "1 2",
                "7\n",
                "\t7",
                "٧",
                "7L",
                "NaN",
            )
        ),
    },
    to_double: {
        **{"38.25": 38.25, " -41 ": -41.0, "1.5e2": 150.0, ".5": 0.5, "1e-999": 0.0},
        **dict.fromkeys(
            (
                "1e999",
                "9" * 400,
                "NaN",
                "Infinity",
                "38,2",
                "38d",
                "0x1p3",
                "38.2\n",
                "",
            )
        ),
    },
    to_boolean: {
        **dict.fromkeys(("True", "TRUE", " t ", "yes", "Y", "1"), True),
        **dict.fromkeys(("False", "f", "No", "n", "0"), False),
        **dict.fromkeys(("on", "2", "1.0", "\ttrue", "")),
    },
    to_timestamp: {
        **dict.fromkeys(
            (
                "2024-03-09T21:30:00.000",
                "2024-03-09 21:30:00",
                " 2024-03-09T21:30:00.0 ",
            ),
            _EVENING_TIMESTAMP,
        ),
        **{
            "2024-02-29": dt.datetime(2024, 2, 29),
            "2024-03-09T21:30:00.000001": _EVENING_TIMESTAMP.replace(microsecond=1),
        },
        **dict.fromkeys(
            (
                "2023-02-29",
                "2024",
                "2024-3-9",
                "03/09/2024",
                "0000-01-01T00:00:00.000",
                "",
            )
        ),
        **dict.fromkeys(
            ("2024-03-09T21:30", "2024-03-09T24:00:00.000", "2024-03-09  21:30:00")
        ),
        **dict.fromkeys(
            (
                "2024-03-09T21:30:00Z",
                "2024-03-09T21:30:00.0000001",
                "2024-03-09T21:30:60.000",
            )
        ),
    },
}


def apply_column_function(spark, function, inputs, data_type="string") -> list:
    df = make_df(spark, [{"value": value} for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize("convert", CONVERSIONS)
def test_conversion_accepts_only_supported_formats(spark, convert):
    cases = CONVERSIONS[convert] | {None: None}
    assert dict(zip(cases, apply_column_function(spark, convert, cases))) == cases


def generate_mutations(original: str, alphabet: str) -> list[str]:
    rng, mutations = random.Random(6), set()
    while len(mutations) < 3000:
        chars = list(original)
        for _ in range(rng.randint(1, 4)):
            chars[rng.randrange(len(chars))] = "".join(
                rng.choices(alphabet, k=rng.choice((0, 1, 1, 1, 2)))
            )
        mutations.add("".join(chars))
    return sorted(mutations)


def test_fuzzed_timestamp_parsing_matches_python(spark):
    def parse_with_python(text):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", text
        ):
            with contextlib.suppress(ValueError):
                return dt.datetime.fromisoformat(text)

    mutations = generate_mutations("2024-03-09T21:30:00.000", "0136-:.T Z+\t")
    assert apply_column_function(spark, to_timestamp, mutations) == [
        parse_with_python(text.strip(" ")) for text in mutations
    ]


def test_fuzzed_number_parsing_matches_python(spark):
    def parse_with_python(text):
        with contextlib.suppress(decimal.InvalidOperation):
            rounded = int(decimal.Decimal(text).quantize(1, decimal.ROUND_HALF_UP))
            return rounded if -(2**63) <= rounded < 2**63 else None

    mutations = generate_mutations("0012.50", "059.eE+- ")
    assert apply_column_function(spark, to_whole_number, mutations) == [
        parse_with_python(text) for text in mutations
    ]


def test_split_record_round_trips_python_csv_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\r\n\\é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['""' * 50_000, "", "x" * 100_000])
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert (
        apply_column_function(spark, lambda name: split_record(F.col(name)), lines)
        == records
    )
    assert set(
        apply_column_function(spark, lambda name: field_count(F.col(name)), lines)
    ) == {3}


def test_field_count_is_null_for_malformed_csv_records(spark):
    malformed_records = ['"open', 'a"b', '"a"b', ' "a"', "a\nb", "a\r", '"a""']
    assert set(
        apply_column_function(
            spark, lambda name: field_count(F.col(name)), malformed_records
        )
    ) == {None}


@pytest.mark.parametrize(
    ("run_date", "first_day"),
    [
        ("2026-01-10", "2025-12-01"),
        ("2024-03-31", "2024-02-01"),
        ("2025-12-01", "2025-11-01"),
    ],
)
def test_previous_month(run_date, first_day):
    run_date = dt.date.fromisoformat(run_date)
    assert previous_month(run_date) == (
        dt.date.fromisoformat(first_day),
        run_date.replace(day=1),
    )


def test_epoch_micros_ignores_session_time_zone(spark):
    dst_gap_timestamp = dt.datetime(2024, 9, 29, 2, 30)
    timestamps = [dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dst_gap_timestamp]
    micros = [
        (timestamp - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        for timestamp in timestamps
    ]
    assert (
        apply_column_function(spark, epoch_micros, timestamps, "timestamp_ntz")
        == micros
    )
    assert (
        apply_column_function(
            spark, lambda name: from_epoch_micros(F.col(name)), micros, "bigint"
        )
        == timestamps
    )


def test_floor_div_is_exact_across_bigint_range(spark):
    numbers = [-(2**63), -661, -660, -1, 0, 659, 660, 2**63 - 1]
    assert apply_column_function(
        spark, lambda name: floor_div(F.col(name), 660), numbers, "bigint"
    ) == [n // 660 for n in numbers]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    base = 10**17
    fractions = [
        (base, base + 1),
        (base + 1, base + 2),
        (base - 1, base),
        (7, 2),
        (0, 5),
    ]
    df = make_df(spark, [{"a": a, "b": b} for a, b in fractions], "a bigint, b bigint")
    assert df.orderBy(fraction_sort_key("a", "b")).collect() == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )


def test_safe_divide_returns_zero_for_zero_denominator(spark):
    assert apply_column_function(
        spark, lambda name: safe_divide(name, name), [0, 3], "bigint"
    ) == [0.0, 1.0]


def test_category_classification_is_case_insensitive_but_does_not_trim(spark):
    rules = DEFAULT_RULES
    cases = {
        "robbery": (True, True, "HIGH"),
        "KIDNAPPING": (True, False, "CRITICAL"),
        "Burglary": (False, True, "MEDIUM"),
        "THEFT": (False, True, "LOW"),
        "HOMICIDE ": (False, False, "LOW"),
        None: (False, False, "LOW"),
    }

    def classify(name):
        return F.struct(
            rules.is_violent(name),
            rules.is_against_property(name),
            rules.severity(name),
        )

    assert apply_column_function(spark, classify, cases) == list(cases.values())


def test_rule_lists_can_be_overridden_individually(spark):
    rules = OffenseRules.from_json('{"critical": ["THEFT"], "high": []}')
    assert apply_column_function(
        spark, rules.severity, ["THEFT", "ROBBERY", "BURGLARY"]
    ) == ["CRITICAL", "LOW", "MEDIUM"]
