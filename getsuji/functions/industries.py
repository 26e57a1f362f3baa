"""Industry label parsing. One column mixes totals, lettered major categories, coded middle categories and sub-rows."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, substring, when

from getsuji.functions.compact import typed_literal, map_lookup
from getsuji.functions.text import drop_leading_chars

# Service divisions of the Japan Standard Industrial Classification: letter -> inclusive code range.
LETTER_RANGES = {
    "G": (37, 41),
    "H": (42, 49),
    "K": (68, 70),
    "L": (72, 74),
    "M": (75, 77),
    "N": (78, 80),
    "O": (82, 82),
    "P": (83, 85),
    "R": (88, 95),
}
LETTERS = list(LETTER_RANGES)
UNCLASSIFIED = "unclassified"
HIGHEST_CODE = 99

# The published totals and the residual class, none of which has a code or a letter.
GRAND_TOTAL = "合計"
SERVICE_TOTAL = "サービス産業計"
RESIDUAL = "その他"
NAMED_HEADINGS = [GRAND_TOTAL, SERVICE_TOTAL, RESIDUAL]

# "Of which" rows are already counted in their parent category. The mart excludes only these two.
SUB_ROW_MARKER = "うち"
EXCLUDED_SUB_ROWS = [
    "82aうち社会教育，職業・教育支援施設",
    "82bうち学習塾，教養・技能教授業",
]

# Air transport is published as `4６`, with a full-width second digit.
AIR_TRANSPORT_RAW_CODE = "4"
AIR_TRANSPORT = "46"

# All compatibility forms of Latin letters are in the first two Unicode planes.
_LATIN_FORMS_END = 0x20000


def has_code(industry: Column) -> Column:
    """Return whether the label starts with an ASCII digit. Uses a range to allow Parquet predicate pushdown."""
    return (industry >= "0") & (industry < chr(ord("9") + 1))


def is_middle_category(industry: Column) -> Column:
    """Return whether the label is a middle category rather than a heading or a sub-row."""
    return has_code(industry) & ~industry.contains(SUB_ROW_MARKER)


def middle_category(industry: Column) -> Column:
    """Parse the middle category code from the label's one or two leading ASCII digits; null if there are none."""
    digits = (
        when(has_code(substring(industry, 2, 1)), substring(industry, 1, 2))
        .when(industry.startswith(AIR_TRANSPORT_RAW_CODE), AIR_TRANSPORT)
        .otherwise(substring(industry, 1, 1))
    )
    return when(has_code(industry), digits).cast("int")


def middle_category_name(industry: Column) -> Column:
    """Strip the two-character code prefix. The residual class has no code and is returned unchanged."""
    return when(industry == RESIDUAL, industry).otherwise(
        drop_leading_chars(industry, 2)
    )


def is_categorised(industry: Column) -> Column:
    """Return whether the label is included in the mart, which covers coded categories and the residual class."""
    return ~industry.isin(EXCLUDED_SUB_ROWS) & (
        has_code(industry) | (middle_category_name(industry) == RESIDUAL)
    )


def large_category(code: Column) -> Column:
    """Map a middle category code to its major category letter; null for codes outside the service divisions."""
    letter_by_code = {
        i: letter
        for letter, (low, high) in LETTER_RANGES.items()
        for i in range(low, high + 1)
    }
    return get(
        typed_literal(
            [letter_by_code.get(i) for i in range(HIGHEST_CODE + 1)], "array<string>"
        ),
        code,
    )


def report_category(code: Column) -> Column:
    """Return the major category letter, defaulting to `UNCLASSIFIED` so report totals include unmapped codes."""
    return coalesce(large_category(code), lit(UNCLASSIFIED))


@cache
def _letter_variants() -> dict[str, str]:
    """Map each character that NFKC-normalises to a major category letter to that letter."""
    characters = map(chr, range(_LATIN_FORMS_END))
    return {
        char: letter
        for char in characters
        if (letter := unicodedata.normalize("NFKC", char)) in LETTER_RANGES
    }


def heading_letter(industry: Column) -> Column:
    """Return the normalised letter of a major category heading; null for other labels."""
    return when(
        ~has_code(industry),
        map_lookup(substring(industry, 1, 1), _letter_variants(), "string"),
    )
