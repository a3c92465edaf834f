"""Date and time expressions. All of them assume the session zone is UTC
(see ``larkspur.session.ensure_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: dt.datetime | str | None) -> Column:
    """A timestamp literal from an aware datetime, naive UTC datetime or ISO text."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def to_utc(value: dt.datetime | str | None) -> dt.datetime | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def from_collected(value: dt.datetime | None) -> dt.datetime | None:
    """An aware UTC datetime from a collected timestamp (PySpark returns
    naive datetimes in the local zone of the Python process)."""
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.astimezone()
    return value.astimezone(dt.timezone.utc)


def hour_start(ts: Column) -> Column:
    """Start of the half-open UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def readable_date(ts: Column) -> Column:
    """``05 January 2024``."""
    return F.date_format(ts, "dd MMMM yyyy")


def hour_range(start: Column) -> Column:
    """``HH:MM - HH:MM`` for the hour starting at ``start``."""
    return F.concat(F.date_format(start, "HH:mm"), F.lit(" - "),
                    F.date_format(start + F.expr("INTERVAL 1 HOUR"), "HH:mm"))


def week_subject(monday: Column) -> Column:
    """Digest subject for the Monday-to-Friday week starting at ``monday``.

    Weeks of a month are numbered from the weekday (Monday = 0) of the month's
    first day, counted as 0 when that is Friday or later. A week whose Friday
    falls in a month starting Monday to Thursday is also week 1 of that month;
    if that month starts on Monday or Tuesday the week is only named so.
    """
    friday = F.date_add(monday, 4)
    w0 = F.weekday(F.trunc(monday, "month"))
    w = F.when(w0 >= 4, F.lit(0)).otherwise(w0)
    week_no = F.floor((F.dayofmonth(monday) + w) / 7).cast("int") + 1
    this_part = F.concat(F.lit("week "), week_no.cast("string"), F.lit(" of "),
                         F.date_format(monday, "MMMM"))
    next_part = F.concat(F.lit("week 1 of "), F.date_format(friday, "MMMM"))
    e = F.weekday(F.trunc(friday, "month"))
    crosses = F.month(friday) != F.month(monday)
    period = (F.when(crosses & (e < 2), next_part)
              .when(crosses & (e < 4), F.concat(this_part, F.lit(" / "), next_part))
              .otherwise(this_part))
    return F.concat(F.lit("Work item digest "), period, F.lit(" "),
                    F.date_format(monday, "dd.MM.yyyy"), F.lit("-"),
                    F.date_format(friday, "dd.MM.yyyy"))


def quarter_start(d: Column) -> Column:
    """First day of the calendar quarter holding ``d``."""
    return F.trunc(d, "quarter")


def iso_utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` with ``.ffffff`` only for non-zero microseconds,
    then ``Z``."""
    micros = F.unix_micros(ts) % 1000000
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(base, F.when(micros != 0, F.date_format(ts, ".SSSSSS")).otherwise(F.lit("")),
                    F.lit("Z"))
