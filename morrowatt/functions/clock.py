"""Local time and calendar expressions for the grid, independent of the session time zone."""

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.functions.holidays import us_holidays

MICROS_PER_HOUR = 3_600_000_000

# Dates flagged as peak days every year.
PEAK_MONTH = 11
PEAK_DAYS_OF_MONTH = (24, 25, 26)


def _timestamp_ntz_sql(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def timestamp_ntz_from_micros(micros: str) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a TIMESTAMP_NTZ."""
    return F.expr(_timestamp_ntz_sql(micros))


def add_hours(ts: str, hours: int | str) -> Column:
    """Add elapsed hours to a timestamp, avoiding intervals, which use the session time zone."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts}) + ({hours}) * {MICROS_PER_HOUR})"
    )


def peak_day_flag(day: str) -> Column:
    """Return 1 on the fixed peak dates of any year, otherwise 0."""
    peak_days = ", ".join(map(str, PEAK_DAYS_OF_MONTH))
    return F.expr(f"int(month({day}) = {PEAK_MONTH} AND day({day}) IN ({peak_days}))")


@dataclass(frozen=True)
class GridCalendar:
    """The time zone that defines a grid's day boundaries, and the range of modelled years."""

    zone: str = "America/New_York"
    first_year: int = 2018
    last_year: int = 2025

    def __post_init__(self) -> None:
        ZoneInfo(self.zone)
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} is after last_year {self.last_year}"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def holidays(self) -> dict[dt.date, str]:
        return us_holidays(self.first_year, self.last_year)

    def require_modelled(self, day: dt.date) -> None:
        """Raise ValueError if `day` is outside the modelled years.

        Load files and holidays for other years would not be picked up.
        """
        if day.year not in self.years:
            year_range = f"{self.first_year} to {self.last_year}"
            raise ValueError(f"{day} lies outside the modelled years {year_range}")

    def wall_micros(self, ts: str = "ts") -> Column:
        """Return local wall-clock time as microseconds since 1970, for exact local arithmetic."""
        return F.expr(self._wall_micros(ts))

    def wall_clock(self, ts: str = "ts") -> Column:
        """Return local wall-clock time as a TIMESTAMP_NTZ."""
        return F.expr(self._wall_clock(ts))

    def date(self, ts: str = "ts") -> Column:
        """Return the local date."""
        return F.expr(f"date({self._wall_clock(ts)})")

    def hour(self, ts: str = "ts") -> Column:
        """Return the local hour (0 to 23)."""
        return F.expr(f"hour({self._wall_clock(ts)})")

    def year(self, ts: str = "ts") -> Column:
        """Return the local year."""
        return F.expr(f"year(date({self._wall_clock(ts)}))")

    def instant(self, day: str, hour: int = 0) -> Column:
        """Convert a local date and hour to a UTC timestamp."""
        local_ts = f"timestamp_seconds(unix_date({day}) * 86400L + {hour * 3600})"
        return F.expr(f"to_utc_timestamp({local_ts}, '{self.zone}')")

    def hours_in(self, day: str) -> Column:
        """Return the number of hours in a local day: 23, 24 or 25."""
        start = self.instant(day)
        end = self.instant(f"date_add({day}, 1)")
        return (F.unix_seconds(end) - F.unix_seconds(start)) / 3600

    def is_daylight_savings(self, ts: str = "ts") -> Column:
        """Return whether DST is in effect. A DST shift is always at least 30 minutes."""
        new_year = dt.datetime(self.last_year, 1, 1, tzinfo=ZoneInfo(self.zone))
        standard_offset = (new_year.utcoffset() - new_year.dst()) // dt.timedelta(
            microseconds=1
        )
        utc_offset = f"{self._wall_micros(ts)} - unix_micros({ts})"
        return F.expr(f"{utc_offset} >= {standard_offset + MICROS_PER_HOUR // 2}")

    def is_holiday(self, day: str, name: str | None = None) -> Column:
        """Return whether `day` is a holiday in the modelled years, optionally matching `name`."""
        dates = [
            f"DATE '{d}'"
            for d, holiday_name in self.holidays.items()
            if name in (None, holiday_name)
        ]
        return F.expr(f"{day} IN ({', '.join(dates)})" if dates else "false")

    def day_bounds(self, day: dt.date) -> tuple[dt.datetime, dt.datetime]:
        """Return the UTC start times of the first and last hours of a local day."""
        start, end = (
            dt.datetime.combine(d, dt.time(), ZoneInfo(self.zone)).astimezone(dt.UTC)
            for d in (day, day + dt.timedelta(days=1))
        )
        return start, end - dt.timedelta(hours=1)

    def _wall_micros(self, ts: str) -> str:
        return f"unix_micros(from_utc_timestamp({ts}, '{self.zone}'))"

    def _wall_clock(self, ts: str) -> str:
        return _timestamp_ntz_sql(self._wall_micros(ts))


EASTERN = GridCalendar()
UTC = GridCalendar(zone="UTC")


def get_target_date(as_of: dt.date) -> dt.date:
    """Return the forecast target date for a run on `as_of`."""
    return as_of + dt.timedelta(days=1)
