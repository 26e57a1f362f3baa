"""Test column expressions against known examples and pure Python reference implementations."""

import csv
import re
import unicodedata
from datetime import UTC, date, datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_size, col, struct, when

from getsuji.functions import csv_lines, holidays, industries, periods, text
from getsuji.functions.numbers import array_median
from getsuji.functions.units import unit_scale


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values):
        df = spark.createDataFrame(pa.table({"given": list(values)})).repartition(1)
        return dict(df.select("given", column_fn(col("given"))).collect())

    return evaluate_expression


def test_converts_period_labels_to_date_strings_without_validation(evaluate):
    expected = {
        "2022年1月": "2022-01-01",
        "2022年10月": "2022-10-01",
        "2022年1月  p": "2022-01-01",
        "2022年12月  p": "2022-12-01",
        "2022年1月 p": "2022年1-01 p",
        "2022年1月分": "2022年1-01分",
        "2022年４月": "2022-0４-01",
        "21年16月": "21-16-01",
        "2022年1～3月": None,
        "2022年10～12月": None,
        "2022年": None,
        "2022年度": None,
        None: None,
    }

    def convert_monthly_label(label):
        return when(
            periods.looks_monthly(label),
            periods.to_date_string(periods.strip_provisional_suffix(label)),
        )

    assert evaluate(convert_monthly_label, expected) == expected


def test_parses_every_valid_month_label(evaluate):
    months = [
        date(year, month, 1) for year in range(1900, 2100) for month in range(1, 13)
    ]
    expected = {
        label: month
        for month in months
        for label in periods.standard_month_labels(month)
    }
    expected |= dict.fromkeys(
        [
            "1899年1月",
            "2100年1月",
            "2022年01月",
            "2022年13月",
            "2022年1月\n",
            "2022年1月 p",
            "",
        ]
    )
    actual = evaluate(
        lambda label: when(periods.is_valid_month(label), periods.parse_month(label)),
        expected,
    )
    assert actual == expected


def test_industry_labels_split_into_code_name_and_letter(evaluate):
    expected = {
        "37通信業": (37, "通信業", "G"),
        "4６航空運輸業": (46, "航空運輸業", "H"),
        "4": (46, None, "H"),
        "04畜産": (4, "畜産", None),
        "371固定電気通信業": (37, "1固定電気通信業", "G"),
        "5鉱業": (5, "業", None),
        "71学術・開発研究機関": (71, "学術・開発研究機関", None),
        "95": (95, "", "R"),
        "３７通信業": (None, "通信業", None),
        "その他": (None, "その他", None),
        "計": (None, None, None),
        "": (None, None, None),
    }

    def parse_industry(industry):
        code = industries.middle_category(industry)
        return struct(
            code,
            industries.middle_category_name(industry),
            industries.large_category(code),
        )

    assert evaluate(parse_industry, expected) == expected


def test_heading_letter_handles_unicode_variants(evaluate):
    expected = {
        "G情報": "G",
        "Ｒサービス": "R",
        "Ⓚ": "K",
        "\N{KELVIN SIGN}": "K",
        "𝐇運輸": "H",
        "g": None,
        "Ｚ": None,
        "": None,
    }
    assert evaluate(industries.heading_letter, expected) == expected


def test_nfkc_matches_python_for_all_unnormalised_characters(evaluate):
    characters = [
        char
        for char in map(chr, range(0x30000))
        if not unicodedata.is_normalized("NFKC", char)
    ]
    expected = {
        value: unicodedata.normalize("NFKC", value)
        for value in [*characters, "ｶﾞｽ業", "が", ""]
    }
    assert evaluate(text.nfkc, [*expected, None]) == expected | {None: None}


def test_unit_scale_ignores_character_width(evaluate):
    expected = {
        "千円": ("円", 1000),
        "１００万円 ": ("円", 1_000_000),
        "千　人": ("人", 1000),
        "件": None,
        None: None,
    }
    assert evaluate(unit_scale, expected) == expected


def test_csv_splitting_matches_strict_parser_for_all_short_lines(evaluate):
    def parse_strict_csv(line):
        if re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', line + ","):
            return next(csv.reader([line + ",end"]))[:-1]
        return None

    lines = [
        "".join(line) for length in range(8) for line in product('",1 ', repeat=length)
    ]
    expected = {line: parse_strict_csv(line) for line in lines}
    assert evaluate(csv_lines.fields_of, lines) == expected
    valid_lines = {
        line
        for line, fields in expected.items()
        if fields and len(fields) == 2 and set(fields[1]) <= {"1"}
    }
    assert evaluate(lambda line: csv_lines.is_valid_record(line, 2), lines) == {
        line: line in valid_lines for line in lines
    }


def test_long_csv_lines_do_not_cause_stack_overflow(evaluate):
    quotes = '"' + '""a' * 100_000 + '"'
    commas = '"a,",' * 100_000
    field_counts = evaluate(
        lambda line: array_size(csv_lines.fields_of(line)),
        [quotes, commas, quotes[:-1]],
    )
    assert field_counts == {quotes: 1, commas: 100_001, quotes[:-1]: None}


def test_date_rolls_over_at_midnight_jst(spark):
    timestamps = [
        datetime(2022, 12, 31, 14, 59, 59, 999_999, UTC),
        datetime(2022, 12, 31, 15, tzinfo=UTC),
    ]
    df = spark.createDataFrame(
        pa.table({"instant": [*timestamps, datetime(1969, 12, 31, 14, tzinfo=UTC)]})
    )
    dates = [row[0] for row in df.select(periods.to_jst_date(col("instant"))).collect()]
    assert dates == [date(2022, 12, 31), date(2023, 1, 1), date(1969, 12, 31)]


def test_array_median(spark):
    df = spark.createDataFrame(
        [([3.0, 1.0, 9.0],), ([4.0, 1.0, 9.0, 2.0],), ([],)], "numbers array<double>"
    )
    assert [row[0] for row in df.select(array_median(col("numbers"))).collect()] == [
        3.0,
        3.0,
        None,
    ]


@pytest.mark.parametrize(
    ("year", "days"),
    [
        (
            2019,
            "1/1 1/14 2/11 3/21 4/29 4/30 5/1 5/2 5/3 5/4 5/5 5/6 7/15 8/11 8/12 9/16 9/23 10/14 10/22 11/3 11/4 11/23",
        ),
        (
            2020,
            "1/1 1/13 2/11 2/23 2/24 3/20 4/29 5/3 5/4 5/5 5/6 7/23 7/24 8/10 9/21 9/22 11/3 11/23",
        ),
        (
            2021,
            "1/1 1/11 2/11 2/23 3/20 4/29 5/3 5/4 5/5 7/22 7/23 8/8 8/9 9/20 9/23 11/3 11/23",
        ),
        (
            2023,
            "1/1 1/2 1/9 2/11 2/23 3/21 4/29 5/3 5/4 5/5 7/17 8/11 9/18 9/23 10/9 11/3 11/23",
        ),
    ],
)
def test_public_holidays(year, days):
    assert [
        f"{day.month}/{day.day}" for day in sorted(holidays.public_holidays(year))
    ] == days.split()


def test_day_counts_for_leap_year_february():
    assert holidays.monthly_day_counts(2020)[1] == (29, 20, 2)
