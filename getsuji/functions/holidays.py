"""Japanese business calendar under the Act on National Holidays since 2007. Earlier years are approximate."""

import calendar
from datetime import date, timedelta

# Fixed-date holidays as (month, day), with inclusive year ranges for those observed only in some years.
_FIXED_HOLIDAYS = [(1, 1), (2, 11), (4, 29), (5, 3), (5, 4), (5, 5), (11, 3), (11, 23)]
_FIXED_HOLIDAY_YEAR_RANGES = {
    (2, 23): (2020, 9999),
    (8, 11): (2016, 9999),
    (12, 23): (1989, 2018),
}
# Holidays on the nth Monday of a month, as (month, n).
_MONDAY_HOLIDAYS = [(1, 2), (7, 3), (9, 3), (10, 2)]
# The 1980 equinoxes as (month, fractional day), and their drift in days per year.
_EQUINOXES_1980 = [(3, 20.8431), (9, 23.2488)]
_EQUINOX_DRIFT = 0.242194
# Holidays added for the enthronement, and holidays rescheduled for the Olympic Games.
_ONE_OFF_HOLIDAYS = [date(2019, 5, 1), date(2019, 10, 22)]
_RESCHEDULED_HOLIDAYS = {
    date(2020, 7, 20): date(2020, 7, 23),
    date(2020, 8, 11): date(2020, 8, 10),
    date(2020, 10, 12): date(2020, 7, 24),
    date(2021, 7, 19): date(2021, 7, 22),
    date(2021, 8, 11): date(2021, 8, 8),
    date(2021, 10, 11): date(2021, 7, 23),
}
_DAY = timedelta(days=1)


def _named_holidays(year: int) -> set[date]:
    years_since_1980 = year - 1980
    month_days = [
        *_FIXED_HOLIDAYS,
        *(
            day
            for day, (first_year, last_year) in _FIXED_HOLIDAY_YEAR_RANGES.items()
            if first_year <= year <= last_year
        ),
        *(
            (month, 7 * nth - date(year, month, 7).weekday())
            for month, nth in _MONDAY_HOLIDAYS
        ),
        *(
            (
                month,
                int(day + _EQUINOX_DRIFT * years_since_1980 - years_since_1980 // 4),
            )
            for month, day in _EQUINOXES_1980
        ),
    ]
    dates = [date(year, *day) for day in month_days] + [
        day for day in _ONE_OFF_HOLIDAYS if day.year == year
    ]
    return {_RESCHEDULED_HOLIDAYS.get(day, day) for day in dates}


def public_holidays(year: int) -> set[date]:
    """Return the named holidays, bridge days between two of them, and substitute holidays for those on a Sunday."""
    named = _named_holidays(year)
    holidays = named | {day + _DAY for day in named if day + 2 * _DAY in named}
    for day in named:
        if day.weekday() == calendar.SUNDAY:
            holidays.add(
                next(
                    day + offset * _DAY
                    for offset in range(1, 7)
                    if day + offset * _DAY not in named
                )
            )
    return holidays


def monthly_day_counts(year: int) -> list[tuple[int, int, int]]:
    """Return the counts of (calendar days, weekdays, holidays on weekdays) for each month of the year."""
    weekday_holiday_months = [
        day.month for day in public_holidays(year) if day.weekday() < calendar.SATURDAY
    ]
    counts = []
    for month in range(1, 13):
        first_weekday, num_days = calendar.monthrange(year, month)
        num_weekdays = sum(
            (first_weekday + day) % 7 < calendar.SATURDAY for day in range(num_days)
        )
        counts.append((num_days, num_weekdays, weekday_holiday_months.count(month)))
    return counts
