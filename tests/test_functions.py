"""Tests for the raw string parsers and shared column expressions."""

import math
import random
import re
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from marketstrata.functions import casts, geo, text, times
from marketstrata.operators.frames import create_literal_df
from marketstrata.session import temporary_settings


def apply(spark, expression, values):
    df = create_literal_df(spark, [(value,) for value in values], "value string")
    return dict(df.repartition(2).select("value", expression).collect())


def assert_parses(spark, parser, cases):
    assert apply(spark, F.expr(parser("value")), cases) == cases


def test_integer_cast_rounds_once_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "007": 7,
        "3.5": 4,
        "-2.5": -3,
        "2.4999999999999999999999": 2,
        "1e3": 1000,
        "\t12 \n": 12,
        "+5.": 5,
    }
    boundary_cases = {
        "2147483647": 2147483647,
        "-2147483648.4": -2147483648,
        "2147483647.5": None,
        "2147483648": None,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            ".",
            "12,50",
            "0x10",
            "1_000",
            "NaN",
            "Infinity",
            "5d",
            " 5",
            "٣",
            "\x015",
        ]
    )
    assert_parses(spark, casts.as_integer, valid_cases | boundary_cases | invalid_cases)


def test_money_cast_handles_extreme_exponents_without_failing_or_hanging(spark):
    cases = {
        "1e-999999999": 0,
        "0e999999999": 0,
        "-1e-99999999999": 0,
        "1e2147483647": None,
        "1e99999999999": None,
    }
    assert_parses(spark, casts.as_money, cases)


def test_money_cast_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)

    def generate_digits(max_length):
        return "".join(rng.choices("04599", k=rng.randint(1, max_length)))

    def get_expected_amount(number):
        amount = Decimal(number).quantize(
            Decimal("0.01"), context=Context(prec=99, rounding=ROUND_HALF_UP)
        )
        return amount if abs(amount) < 10**8 else None

    numbers = [
        f"{rng.choice('+-')}{generate_digits(9)}.{generate_digits(45)}{rng.choice(['', 'e2', 'E-3'])}"
        for _ in range(2000)
    ]
    assert_parses(
        spark,
        casts.as_money,
        {
            number: get_expected_amount(number)
            for number in [*numbers, "99999999.995", ".005"]
        },
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_timestamp_cast_preserves_wall_clock_time_across_time_zones(spark, zone):
    valid_cases = {
        "2018-11-04": datetime(2018, 11, 4),
        "2018-11-04T00:30  ": datetime(2018, 11, 4, 0, 30),
        "2018-01-31 10:11:12.1234569": datetime(2018, 1, 31, 10, 11, 12, 123456),
        "2018-01-31 10:11:12-03:00": datetime(2018, 1, 31, 10, 11, 12),
        "2018-01-31T10:11:12Z": datetime(2018, 1, 31, 10, 11, 12),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid_values = [
        None,
        "",
        "2018",
        "2018-03",
        "2018-02-30",
        "2018-1-5",
        "31/01/2018",
        " 2018-01-31",
        "0000-01-01",
    ]
    invalid_values += [
        "2018-01-31 24:00",
        "2018-01-31 10",
        "2018-01-31 10:11Z",
        "2018-01-31\n",
        "2018-01-31 10:11:60",
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_parses(spark, casts.as_time, valid_cases | dict.fromkeys(invalid_values))


def test_trim_removes_only_spaces(spark):
    assert_parses(
        spark, casts.as_trimmed, {" a ": "a", "\ta ": "\ta ", "   ": "", None: None}
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    row = (
        datetime(2018, 11, 3, 23),
        datetime(2018, 11, 4, 0, 30, 0, 5),
        datetime(2018, 11, 4, 0, 15, tzinfo=UTC),
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        df = create_literal_df(
            spark, [row], "a timestamp_ntz, b timestamp_ntz, at timestamp"
        )
        expressions = [
            times.seconds_between("a", "b"),
            times.calendar_days_between("a", "b"),
            times.truncate_to_month("b"),
        ]
        result = df.select(*expressions, times.to_utc_timestamp_ntz("at")).first()
    assert result == (
        Decimal("5400.000005"),
        1,
        date(2018, 11, 1),
        datetime(2018, 11, 4, 0, 15),
    )


def test_tokenisation_matches_unicode_normalisation(spark):
    def reference_tokenise(value):
        base_characters = (
            part
            for part in unicodedata.normalize("NFD", value)
            if unicodedata.category(part)[0] != "M"
        )
        return re.findall("[a-z]+", "".join(base_characters).lower())

    def has_stable_category(character):
        return (
            unicodedata.category(character)
            == unicodedata.ucd_3_2_0.category(character)
            not in ("Cn", "Cs")
        )

    characters = list(filter(has_stable_category, map(chr, range(0x10000))))
    texts = [
        " ".join(f"x{character}y" for character in characters[start::50])
        for start in range(50)
    ]
    assert apply(spark, text.words("value"), texts) == {
        value: reference_tokenise(value) for value in texts
    }


def test_normalize_name_ignores_case_accents_and_punctuation(spark):
    names = ["São João 2", "são-joão\t2", "SAOJOAO2"]
    assert set(apply(spark, text.normalize_name("value"), names).values()) == {
        "saojoao2"
    }


def test_great_circle_distances(spark):
    point_pairs = [
        (-23.5, -46.6, -23.5, -46.6),
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 1.0, 1.0),
    ]
    df = create_literal_df(spark, point_pairs, "a double, b double, c double, d double")
    distances = [
        row[0] for row in df.select(geo.great_circle_km("a", "b", "c", "d")).collect()
    ]
    assert distances == [
        0.0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
    ]
