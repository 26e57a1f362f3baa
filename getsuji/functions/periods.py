"""Parsing of Japanese period labels, such as `2021年4月  p`, and calendar month arithmetic."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    lit,
    make_date,
    pmod,
    replace,
    substring,
    unix_micros,
    when,
    year,
)

from getsuji.functions.compact import map_lookup
from getsuji.functions.text import replace_all, is_full_match

JST = timezone(timedelta(hours=9))
# Start time of the daily run, as an offset from midnight JST.
DAILY_RUN_OFFSET = timedelta(hours=2)
PROVISIONAL_SUFFIX = "  p"
FISCAL_YEAR_START = 4

YEAR = "(?:19|20)[0-9]{2}"
VALID_MONTH_PATTERN = f"{YEAR}年(?:[1-9]|1[0-2])月(?:{PROVISIONAL_SUFFIX})?"

# Valid labels cover only these 2,400 months, which bounds the cardinality of anything keyed by month.
FIRST_MONTH = date(1900, 1, 1)
LAST_MONTH = date(2099, 12, 1)

# Month number keyed by the two characters after the year: `1月` to `9月`, `10` to `12`, then `01` to `09`.
_MONTH_NUMBERS = {
    f"{number:0{width}}月"[:2]: number for width in (1, 2) for number in range(1, 13)
}


def looks_monthly(label: Column) -> Column:
    """Return whether the label has any one or two characters between `年` and `月` (the mart's lenient check)."""
    return label.rlike("(?s)年.{1,2}月")


def is_valid_month(label: Column) -> Column:
    """Return whether the label is a valid month in the standard format (the strict check used by analyses)."""
    return is_full_match(label, VALID_MONTH_PATTERN)


def standard_month_labels(month: date) -> list[str]:
    """Return the standard final and provisional labels for a month."""
    return [
        f"{month.year}年{month.month}月{suffix}" for suffix in ("", PROVISIONAL_SUFFIX)
    ]


def is_provisional(label: Column) -> Column:
    """Return whether the label marks a provisional value that the provider expects to revise."""
    return label.endswith("p")


def strip_provisional_suffix(label: Column) -> Column:
    """Remove the standard provisional suffix from the label."""
    return when(
        is_provisional(label), replace_all(label, PROVISIONAL_SUFFIX)
    ).otherwise(label)


def to_date_string(label: Column) -> Column:
    """Convert a label with no provisional suffix to a date string, e.g. `2022年1月` to `2022-01-01`.

    This substitutes characters without validation, so malformed labels produce malformed output: `2022年1月 p` gives
    `2022年1-01 p`. Dashboards built on the mart rely on no rows being dropped here.
    """
    year_separator = (
        when(~label.endswith("月"), "年")
        .when(substring(label, -3, 1) == "年", "-0")
        .when(substring(label, -4, 1) == "年", "-")
        .otherwise("年")
    )
    return replace_all(replace(label, lit("年"), year_separator), "月", "-01")


def parse_year(label: Column) -> Column:
    """Parse the year from a label, assuming it starts with one."""
    return substring(label, 1, 4).try_cast("int")


def parse_month(label: Column) -> Column:
    """Parse a label into the first day of its month, assuming it is a monthly label."""
    return make_date(
        parse_year(label),
        map_lookup(substring(label, 6, 2), _MONTH_NUMBERS, "int"),
        lit(1),
    )


def month_index(month: Column) -> Column:
    """Return the number of months since year zero, for differences and window ranges in calendar months."""
    return year(month) * 12 + F.month(month) - 1


def fiscal_year(month: Column) -> Column:
    """Return the month's fiscal year (April to March), identified by the calendar year in which it starts."""
    return year(add_months(month, 1 - FISCAL_YEAR_START))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by `unix_micros`."""
    return duration // timedelta(microseconds=1)


def time_bucket(
    timestamp: Column, width: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the index of the `width`-sized bucket containing `timestamp + offset`, in any session time zone."""
    shifted_micros = unix_micros(timestamp) + to_microseconds(offset)
    width_micros = lit(to_microseconds(width))
    return call_function(
        "div", shifted_micros - pmod(shifted_micros, width_micros), width_micros
    )


def to_jst_date(timestamp: Column) -> Column:
    """Convert a timestamp to a date in JST, the providers' time zone."""
    return date_from_unix_date(
        time_bucket(timestamp, timedelta(days=1), JST.utcoffset(None))
    )


def jst_midnight(day: date) -> datetime:
    """Return the start of the given day in JST."""
    return datetime(day.year, day.month, day.day, tzinfo=JST)
