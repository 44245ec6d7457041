"""Date parsing and calendar arithmetic as Column expressions.

Parsing is strict: a value either matches an explicit layout and names a
real calendar day, or it yields null so that the caller can quarantine the
row. No format is ever inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.text import DUTCH_MONTHS, DUTCH_WEEKDAYS, strip_whitespace

_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _month_parts() -> Column:
    """From a month's name to its number between hyphens."""
    pairs = []
    for number, month in enumerate(DUTCH_MONTHS, start=1):
        pairs += [F.lit(month), F.lit(f"-{number}-")]
    return F.create_map(*pairs)


def _month(label: Column) -> Column:
    """The month that ends a label, as :func:`_month_parts` writes it, or null."""
    return F.element_at(_month_parts(), F.substring_index(label, " ", -1))


# 'year weekday day month' with single spaces, e.g. '2023 zondag 1 januari'. The
# month is looked up by name, so here it may be any word.
_PERIOD_LABEL = "^[0-9]{4} (" + "|".join(DUTCH_WEEKDAYS) + ") [0-9]{1,2} [a-z]+$"


def stripped_label_date(label: Column | str) -> Column:
    """Calendar day of an already stripped period label, or null.

    A valid label is 'year weekday day month' with single spaces: four
    digits, a lower-case Dutch weekday, one or two digits and a lower-case
    Dutch month, naming a real day. The weekday is ignored, even when it
    contradicts the date; '31 februari' gives null.
    """
    lab = _as_col(label)
    day = F.substring_index(F.substring_index(lab, " ", 3), " ", -1)
    return F.when(lab.rlike(_PERIOD_LABEL), F.concat(F.substring(lab, 1, 4), _month(lab), day).try_cast("date"))


def period_label_date(col: Column | str) -> Column:
    """Calendar day named by a raw Dutch period label, or null when invalid.

    The label is stripped of surrounding Unicode white space first. Prefer
    :func:`with_label_date` on DataFrames: it strips once per row.
    """
    return stripped_label_date(strip_whitespace(_as_col(col)))


def with_label_date(df: DataFrame, label: str = "Perioden", out: str = "date") -> DataFrame:
    """Add ``out``, the day named by the period label in column ``label``.

    The stripped label is projected on its own first, so Catalyst keeps it
    as one evaluated column instead of inlining the strip into each use. The
    day comes out of an array of one, because a later filter on a plain column
    would be moved below it and parse every label a second time.
    """
    tmp, text = "__stripped_label", F.col(label)
    # Stripping costs as much as parsing, and a label from a digit to a month needs none.
    bare = F.ascii(text).between(ord("0"), ord("9")) & _month(text).isNotNull()
    return (df.withColumn(tmp, F.when(bare, text).otherwise(strip_whitespace(text)))
              .select("*", F.explode(F.array(stripped_label_date(tmp))).alias(out))
              .drop(tmp))


def is_us_date(text: Column) -> Column:
    """True when ``text`` is exactly MM/dd/yyyy and names a real day."""
    return text.rlike(_US_DATE) & F.try_to_date(text, "MM/dd/yyyy").isNotNull()


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is exactly yyyy-MM-dd and names a real day."""
    return text.rlike(_ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def quote_date(col: Column | str) -> Column:
    """Trading day of a quote export row, or null when unreadable.

    Accepts MM/dd/yyyy and yyyy-MM-dd after removing surrounding white
    space.
    """
    text = strip_whitespace(_as_col(col))
    return (F.when(text.rlike(_US_DATE), F.try_to_date(text, "MM/dd/yyyy"))
             .when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd")))


def to_date_col(value: Column | str | dt.date) -> Column:
    """A date literal or an existing date column."""
    if isinstance(value, dt.date):
        return F.lit(value)
    if isinstance(value, str):
        return F.to_date(F.lit(value))
    return value


def last_sunday(day: Column | str | dt.date) -> Column:
    """The last Sunday on or before ``day`` (``day`` itself on a Sunday)."""
    d = to_date_col(day)
    # dayofweek: 1 = Sunday ... 7 = Saturday.
    return F.date_sub(d, F.dayofweek(d) - 1)


def holdout_bounds(as_of: Column | str | dt.date, predict: int = 14, long_lag: int = 14,
                   rolling: int = 7) -> dict[str, Column]:
    """Train end and test window of the weekly run for ``as_of``.

    With ``sun`` the last Sunday on or before ``as_of``:
    begin = sun - (predict + long_lag - 1), train_end = begin - 1,
    test_start = begin + rolling and test_end = sun - 7.
    """
    sun = last_sunday(as_of)
    begin = F.date_sub(sun, predict + long_lag - 1)
    return {
        "begin": begin,
        "train_end": F.date_sub(begin, 1),
        "test_start": F.date_add(begin, rolling),
        "test_end": F.date_sub(sun, 7),
    }


def holdout_bounds_py(as_of: dt.date, predict: int = 14, long_lag: int = 14,
                      rolling: int = 7) -> dict[str, dt.date]:
    """Same as :func:`holdout_bounds` for a Python date, for plan literals."""
    # isoweekday: Monday = 1 ... Sunday = 7.
    sun = as_of - dt.timedelta(days=as_of.isoweekday() % 7)
    begin = sun - dt.timedelta(days=predict + long_lag - 1)
    return {
        "begin": begin,
        "train_end": begin - dt.timedelta(days=1),
        "test_start": begin + dt.timedelta(days=rolling),
        "test_end": sun - dt.timedelta(days=7),
    }


def sundays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Sunday from ``first`` to ``last`` inclusive (both Sundays)."""
    if first.isoweekday() != 7 or last.isoweekday() != 7:
        raise ValueError("run dates must be Sundays")
    out, d = [], first
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=7)
    return out
