"""Mixed-format date parsing.

Exports carry dates in several layouts.  Each layout is recognised by a regular
expression and then parsed with a strict pattern, so impossible calendar dates
(``2025-02-30``) give null instead of being rolled over.  The first layout that
yields a real date wins; ambiguous ``a/b/yyyy`` values are month-first by
default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws

# Time of day accepted after an ISO date: HH:mm, HH:mm:ss or HH:mm:ss.fraction,
# optionally followed by Z or a numeric offset.  The time itself is dropped.
_TIME_OF_DAY = r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?"


@dataclass(frozen=True)
class DateLayout:
    """One accepted layout: a full-match regex and the strict pattern used on
    the captured date text (group 1 of ``regex``)."""

    name: str
    regex: str
    pattern: str


# Year 0000 is not a calendar year, so every layout requires a year from 0001.
_YEAR = r"(?!0000)\d{4}"

ISO = DateLayout("iso", rf"^({_YEAR}-\d{{1,2}}-\d{{1,2}})$", "yyyy-M-d")
DEFAULT_DATE_LAYOUTS: tuple[DateLayout, ...] = (
    ISO,
    DateLayout("slashed_iso", rf"^({_YEAR}/\d{{1,2}}/\d{{1,2}})$", "yyyy/M/d"),
    DateLayout("compact", rf"^({_YEAR}\d{{2}}\d{{2}})$", "yyyyMMdd"),
    DateLayout("iso_with_time", rf"^({_YEAR}-\d{{2}}-\d{{2}})[T ]{_TIME_OF_DAY}$", "yyyy-MM-dd"),
    DateLayout("month_first", rf"^(\d{{1,2}}/\d{{1,2}}/{_YEAR})$", "M/d/yyyy"),
    DateLayout("day_first", rf"^(\d{{1,2}}/\d{{1,2}}/{_YEAR})$", "d/M/yyyy"),
)


def parse_date(c: Column | str, layouts: tuple[DateLayout, ...] = DEFAULT_DATE_LAYOUTS,
               stripped: bool = False) -> Column:
    """Parse text into a ``DateType`` value with the first layout that gives a
    real calendar date; null when none does.  Pass ``stripped=True`` when the
    input is already free of surrounding white space."""
    s = F.col(c) if isinstance(c, str) else c
    if not stripped:
        s = strip_ws(s)
    return F.coalesce(*[F.when(s.rlike(layout.regex), _date_of(s, layout)) for layout in layouts])


def _date_of(s: Column, layout: DateLayout) -> Column:
    # A plain ISO date needs no pattern, and casting is several times faster.
    if layout == ISO:
        return s.try_cast("date")
    return F.try_to_date(F.regexp_extract(s, layout.regex, 1), layout.pattern)
