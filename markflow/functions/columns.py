"""Derived columns shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Epoch seconds stay as ``bigint`` columns; dates are derived without going
through the session time zone, so a report gives the same UTC days wherever
it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markflow.config import DAY, HALF_DAY

GRADE_TYPE = "decimal(10,5)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_days(time_col: str | Column, now: int) -> Column:
    """Age in rounded days: floor((now - t + 12 h) / 1 day)."""
    t = _col(time_col)
    return F.floor((F.lit(now) - t + F.lit(HALF_DAY)) / F.lit(DAY)).cast("int")


def band(age: str | Column, orange: int | None, red: int) -> Column:
    """green, orange when age > ``orange``, red when age > ``red``."""
    a = _col(age)
    expr = F.when(a > red, F.lit("red"))
    if orange is not None:
        expr = expr.when(a > orange, F.lit("orange"))
    return expr.otherwise(F.lit("green"))


def utc_day(time_col: str | Column) -> Column:
    """The UTC calendar date of an epoch second, independent of session zone."""
    return F.date_from_unix_date(F.floor(_col(time_col) / F.lit(DAY)).cast("int"))


def sunday_week(time_col: str | Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first
    Sunday are week 0 (the C library's ``%U``)."""
    d = utc_day(time_col)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def local_time_week_rule(time_col: str | Column) -> Column:
    """Site-local time by the week rule: +13 h when the Sunday-based week of
    the UTC date is over 39 or under 14 (daylight time), else +12 h."""
    t = _col(time_col)
    week = sunday_week(t)
    offset = F.when((week > 39) | (week < 14), F.lit(13 * 3600)).otherwise(F.lit(12 * 3600))
    return F.timestamp_seconds(t + offset)


def local_time_fixed(time_col: str | Column, hours: int = 13) -> Column:
    """Site-local time with a fixed offset."""
    return F.timestamp_seconds(_col(time_col) + F.lit(hours * 3600))


def local_time_zone(time_col: str | Column, zone: str) -> Column:
    """Wall time in a true time zone, for sites that prefer it to the week rule."""
    return F.from_utc_timestamp(F.timestamp_seconds(_col(time_col)), zone)


def day_label(day: str | Column, style: str) -> Column:
    """Format a date column. Styles: ``dmy`` 01/02/2024, ``dmy2`` 01/02/24,
    ``long`` 01 February 2024."""
    patterns = {"dmy": "dd/MM/yyyy", "dmy2": "dd/MM/yy", "long": "dd MMMM yyyy"}
    return F.date_format(_col(day), patterns[style])


def time_label(time_col: str | Column, clock: int = 24) -> Column:
    """An epoch second in UTC with its time of day: 05 March 2023 15:07:09, or
    with a twelve-hour clock 05 March 2023 3:07 PM. The session's time zone plays
    no part."""
    t = _col(time_col)
    second = F.pmod(t, F.lit(DAY))
    hour, minute = F.floor(second / 3600).cast("int"), F.floor(second / 60 % 60).cast("int")
    if clock == 24:
        shown = F.format_string("%02d:%02d:%02d", hour, minute, (second % 60).cast("int"))
    else:
        shown = F.format_string("%d:%02d %s", (hour + 11) % 12 + 1, minute, F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")))
    return F.when(t.isNotNull(), F.concat_ws(" ", day_label(utc_day(t), "long"), shown))


def last_access_label(time_col: str | Column) -> Column:
    """``never`` for 0, else the UTC date as dd/MM/yyyy."""
    t = _col(time_col)
    return F.when(t == 0, F.lit("never")).otherwise(day_label(utc_day(t), "dmy"))


def idle_days(time_col: str | Column, now: int, cap: int | None = None) -> Column:
    """Rounded days since last access; null when never, or when over ``cap``."""
    t = _col(time_col)
    days = age_days(t, now)
    expr = F.when(t == 0, F.lit(None).cast("int"))
    if cap is not None:
        expr = expr.when(days > cap, F.lit(None).cast("int"))
    return expr.otherwise(days)


def grade_pct(marks: str | Column, out_of: str | Column) -> Column:
    """marks / out_of x 100 rounded half-up to one decimal; null for a quiz
    out of 0 or a null side. Decimal arithmetic, never binary floating point."""
    m = _col(marks).cast(GRADE_TYPE)
    o = _col(out_of).cast(GRADE_TYPE)
    return F.round(F.try_divide(m * F.lit(100), F.when(o != 0, o)), 1).cast(GRADE_TYPE)


def final_grade_pct(finalgrade: str | Column) -> Column:
    """A final grade out of 10 as a percentage."""
    return (_col(finalgrade) * F.lit(10)).cast(GRADE_TYPE)


def attempt_status(timefinish: str | Column, sumgrades: str | Column) -> Column:
    """In progress, Graded or Submitted. An unfinished attempt is in progress
    even if it carries marks."""
    return (
        F.when(_col(timefinish) == 0, F.lit("In progress"))
        .when(_col(sumgrades).isNotNull(), F.lit("Graded"))
        .otherwise(F.lit("Submitted"))
    )


def full_name(first: str | Column = "firstname", last: str | Column = "lastname") -> Column:
    """'first last'; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def initials(first: str | Column = "firstname", last: str | Column = "lastname") -> Column:
    return F.concat(F.left(_col(first), F.lit(1)), F.left(_col(last), F.lit(1)))


def group_code(group_text: str | Column) -> Column:
    """The two-digit number of an 'Assessor Group NN' text, else null."""
    g = F.upper(F.trim(_col(group_text)))
    return F.when(
        g.rlike("^ASSESSOR GROUP [0-9]{2}$"), F.substring(g, 16, 2)
    )


def local_part(address: str | Column) -> Column:
    """The text before the first '@', or empty text when there is none."""
    a = _col(address)
    return F.when(F.instr(a, "@") > 0, F.substring_index(a, "@", 1)).otherwise(F.lit(""))


def url_param(value: str | Column) -> Column:
    """Percent-encode a URL parameter, with spaces as %20."""
    coded = F.replace(F.url_encode(_col(value)), F.lit("+"), F.lit("%20"))
    return F.replace(F.replace(coded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
