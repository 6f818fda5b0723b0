"""The year-less calendar: days of a non-leap year on a 365-day ring.

Trip dates are typed as ``MMDD`` without a year. A day is placed on a ring of 365 days (day 1 is
1 January, day 365 is 31 December); 29 February has no place on it. Windows and intervals wrap
around the year end, and distances are measured the shorter way round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RING_DAYS = 365
# Days in each month of a non-leap year, January to December.
DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
# Days of a non-leap year before the first of each month, January to December.
DAYS_BEFORE_MONTH = (0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334)


_ARRAYS: dict[tuple[int, ...], Column] = {}


def _const_array(values: tuple[int, ...]) -> Column:
    """A literal integer array, built once per process."""
    if values not in _ARRAYS:
        _ARRAYS[values] = F.array(*[F.lit(v) for v in values])
    return _ARRAYS[values]


def _lookup(values: tuple[int, ...], month: Column) -> Column:
    """``values[month - 1]``, null outside 1..12."""
    return F.get(_const_array(values), month - 1)


def days_before_month(month: Column) -> Column:
    """Days of the ring before the first of ``month``; null outside 1..12."""
    return _lookup(DAYS_BEFORE_MONTH, month)


def days_in_month(month: Column) -> Column:
    """Days that ``month`` has on the ring; null outside 1..12."""
    return _lookup(DAYS_IN_MONTH, month)


def ring_day(month: Column, day: Column) -> Column:
    """Position 1..365 of (month, day) on the ring; null for 29 February or an impossible day."""
    valid = (month >= 1) & (month <= 12) & (day >= 1) & (day <= _lookup(DAYS_IN_MONTH, month))
    return F.when(valid, _lookup(DAYS_BEFORE_MONTH, month) + day)


def ring_date(ring: Column) -> Column:
    """The date in 2015 (a non-leap year) of a ring position."""
    return F.date_add(F.lit("2015-01-01").cast("date"), (ring - 1).cast("int"))


def ring_month(ring: Column) -> Column:
    return F.month(ring_date(ring))


def ring_dayofmonth(ring: Column) -> Column:
    return F.dayofmonth(ring_date(ring))


def ring_shift(ring: Column, offset: Column) -> Column:
    """The ring position ``offset`` days after ``ring`` (negative goes back), wrapping."""
    return F.pmod(ring - 1 + offset, F.lit(RING_DAYS)) + 1


def ring_distance(a: Column, b: Column) -> Column:
    """Days between two ring positions the shorter way round (0..182)."""
    return F.least(F.pmod(a - b, F.lit(RING_DAYS)), F.pmod(b - a, F.lit(RING_DAYS)))


def mmdd_ring_day(text: Column) -> Column:
    """Ring position of a four-digit ``MMDD`` string; null unless it names a non-leap-year day."""
    digits = text.rlike("^[0-9]{4}$")
    month = F.when(digits, F.substring(text, 1, 2).try_cast("int"))
    day = F.when(digits, F.substring(text, 3, 2).try_cast("int"))
    return ring_day(month, day)


def mmdd(month: Column, day: Column) -> Column:
    """``MMDD`` text of a month and day."""
    return F.concat(F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))


def is_calendar_date(year: Column, month: Column, day: Column) -> Column:
    """True when (year, month, day) is a real date, 29 February only in leap years."""
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"),
                       F.lpad(day.cast("string"), 2, "0"))
    ok = F.try_to_date(text, "yyyy-MM-dd")
    return (year.isNotNull() & month.isNotNull() & day.isNotNull() & ok.isNotNull()
            & (F.year(ok) == year) & (F.month(ok) == month) & (F.dayofmonth(ok) == day))


def ring_position_date(ring: int):
    """The 2015 date of a ring position (plain Python, for one request's parameters)."""
    import datetime as dt
    return dt.date(2015, 1, 1) + dt.timedelta(days=ring - 1)


def days_of_request(mode: str | None, anchor: int | None, start: int | None, end: int | None,
                    radius: int) -> list[tuple[int, int, int | None]]:
    """(month, day, distance) covered by one resolved request, in plain Python.

    Mirrors ``plans.requests.covered_days`` for a single request, whose day list becomes a
    pushed-down predicate; tests check the two agree for every anchor and interval.
    """
    out = []
    if mode == "around":
        for offset in range(-radius, radius + 1):
            ring = (anchor - 1 + offset) % RING_DAYS + 1
            date = ring_position_date(ring)
            out.append((date.month, date.day, abs(offset)))
    elif mode == "interval":
        length = max((end - start) % RING_DAYS, 1)
        for offset in range(length):
            date = ring_position_date((start - 1 + offset) % RING_DAYS + 1)
            out.append((date.month, date.day, None))
    return out
