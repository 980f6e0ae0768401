"""Rule-based US holiday calendar."""

from datetime import date, timedelta

THANKSGIVING = "Thanksgiving Day"
THANKSGIVING_EVE = "Thanksgiving Eve"
BLACK_FRIDAY = "Black Friday"

_MONDAY = 0
_THURSDAY = 3
_SATURDAY = 5
_SUNDAY = 6

# Fixed-date federal holidays: (name, month, day, first effective year).
_FIXED_DATE_HOLIDAYS = (
    ("New Year's Day", 1, 1, 1),
    ("Juneteenth", 6, 19, 2021),
    ("Independence Day", 7, 4, 1),
    ("Veterans Day", 11, 11, 1),
    ("Christmas Day", 12, 25, 1),
)

# Federal holidays that fall on a Monday: (name, month, earliest possible day).
_MONDAY_HOLIDAYS = (
    ("Martin Luther King Jr. Day", 1, 15),
    ("Washington's Birthday", 2, 15),
    ("Memorial Day", 5, 25),
    ("Labor Day", 9, 1),
    ("Columbus Day", 10, 8),
)

# Offsets in days from Thanksgiving, the fourth Thursday of November.
_THANKSGIVING_OFFSETS = ((THANKSGIVING_EVE, -1), (THANKSGIVING, 0), (BLACK_FRIDAY, 1))

# Offset in days to the observed date when a fixed-date holiday falls on a weekend.
_OBSERVED_SHIFT = {_SATURDAY: -1, _SUNDAY: 1}


def us_holidays(first_year: int, last_year: int) -> dict[date, str]:
    """Return a date-to-name mapping sorted by date, with fewer than 20 entries per year."""
    # Include the following year, since its New Year's Day may be observed on December 31.
    holidays = {
        day: name
        for year in range(first_year, last_year + 2)
        for day, name in _get_holidays_for_year(year)
    }
    return {
        day: holidays[day]
        for day in sorted(holidays)
        if first_year <= day.year <= last_year
    }


def _get_holidays_for_year(year: int) -> list[tuple[date, str]]:
    fixed = [
        (date(year, m, d), name)
        for name, m, d, start_year in _FIXED_DATE_HOLIDAYS
        if year >= start_year
    ]
    observed = [
        (day + timedelta(days=_OBSERVED_SHIFT[day.weekday()]), f"{name} (observed)")
        for day, name in fixed
        if day.weekday() in _OBSERVED_SHIFT
    ]
    mondays = [
        (_weekday_on_or_after(date(year, m, d), _MONDAY), name)
        for name, m, d in _MONDAY_HOLIDAYS
    ]
    thanksgiving = _weekday_on_or_after(date(year, 11, 22), _THURSDAY)
    thanksgiving_days = [
        (thanksgiving + timedelta(days=offset), name)
        for name, offset in _THANKSGIVING_OFFSETS
    ]
    return fixed + observed + mondays + thanksgiving_days


def _weekday_on_or_after(day: date, weekday: int) -> date:
    return day + timedelta(days=(weekday - day.weekday()) % 7)
