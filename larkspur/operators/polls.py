"""All scheduled tracker polls at once, each continuing from the history before it.

A poll compares its rows with a history that earlier polls extended, which looks like a
loop. But what a poll adds never depends on its comparisons, only on its cursor, and the
cursor only on the newest change seen so far. So the cursors are a running maximum over the
polls, the history is one aggregation, and the comparison is an as-of lookup per item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import ts_literal
from larkspur.operators import tracking as tr
from larkspur.operators.sequence import number_rows

# Polls run on weekdays, every 20 minutes from 08:10 to 20:50 UTC.
FIRST_POLL = dt.timedelta(hours=8, minutes=10)
LAST_POLL = dt.timedelta(hours=20, minutes=50)
POLL_EVERY = dt.timedelta(minutes=20)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def next_poll(fetched_at: Column) -> Column:
    """The first scheduled poll at or after a time."""
    day = F.date_trunc("day", fetched_at)
    past = F.unix_micros(fetched_at) - F.unix_micros(day) - F.lit(_micros(FIRST_POLL))
    step = F.greatest(F.ceil(past / F.lit(_micros(POLL_EVERY))), F.lit(0))
    weekday = F.weekday(day)
    today = (weekday < 5) & (step <= (LAST_POLL - FIRST_POLL) // POLL_EVERY)
    ahead = F.when(today, 0).when(weekday >= 4, 7 - weekday).otherwise(1)
    return F.timestamp_micros(F.unix_micros(day) + ahead * F.lit(_micros(dt.timedelta(days=1)))
                              + F.lit(_micros(FIRST_POLL))
                              + F.when(today, step).otherwise(0) * F.lit(_micros(POLL_EVERY)))


def poll_cursors(rows: DataFrame, newest: dt.datetime | None) -> DataFrame:
    """``poll_at, cursor_at`` for every poll of ``rows`` (``poll_at, updated_at``).

    ``newest`` is the latest change in the history before the first poll. The cursor lies one
    second before the latest change known to a poll, or one day before the poll as long as
    none is known. There is one row for each poll, which a single window can order.
    """
    in_time = Window.orderBy("poll_at")
    day_before = F.col("poll_at") - F.expr("INTERVAL 1 DAY")
    polls = rows.groupBy("poll_at").agg(F.max("updated_at").alias("seen"))
    started = F.lit(True) if newest else F.max(F.col("seen") >= day_before).over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.max(F.when(F.col("started"), F.col("seen"))).over(
        in_time.rowsBetween(Window.unboundedPreceding, -1))
    return (polls.withColumn("started", started)
            .withColumn("known", F.greatest(known, ts_literal(newest)))
            .select("poll_at", F.coalesce(F.col("known") - F.expr("INTERVAL 1 SECOND"), day_before)
                    .alias("cursor_at")))


def new_rows_of_polls(normalized: DataFrame, newest: dt.datetime | None) -> DataFrame:
    """The rows that each poll takes up, with their ``poll_at``."""
    rows = normalized.withColumn("poll_at", next_poll(F.col("captured_at")))
    return (rows.join(F.broadcast(poll_cursors(rows, newest)), "poll_at")
            .where(F.col("updated_at") >= F.col("cursor_at")).drop("cursor_at"))


def extended_history(new: DataFrame, history: DataFrame) -> DataFrame:
    """One row per item and time of change, with the ``poll_at`` that added it (NULL if it
    was there before): the first poll that had it adds the latest of its rows."""
    before = history.select(*tr.HISTORY_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in (
        ("page_no", "int"), ("item_pos", "int"), ("response_id", "long"), ("poll_at", "timestamp"))])
    rows = before.unionByName(new.select(before.columns))
    first = F.struct(F.col("poll_at").isNull(), -F.unix_micros("poll_at"), *tr.ARRIVAL)
    return (rows.groupBy("item_id", "updated_at")
            .agg(F.max_by(F.struct(*tr.HISTORY_COLUMNS, "poll_at"), first).alias("kept")).select("kept.*"))


def changes_of_polls(new: DataFrame, extended: DataFrame) -> DataFrame:
    """New rows whose status differs from the item's latest one before their poll, with
    ``old_status``; a NULL status differs from every other."""
    added = extended.groupBy("item_id", "poll_at").agg(
        F.max(F.struct("updated_at", "status")).alias("latest"))
    asked = new.select("item_id", "poll_at").distinct()
    before = Window.partitionBy("item_id").orderBy(F.col("poll_at").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    known = (asked.join(added, ["item_id", "poll_at"], "left")
             .unionByName(added.where("poll_at IS NULL"))
             .withColumn("old", F.max("latest").over(before)).where("poll_at IS NOT NULL"))
    old = known.select("item_id", "poll_at", F.col("old.status").alias("old_status"))
    return new.join(old, ["item_id", "poll_at"]).where(
        F.coalesce(F.col("status") != F.col("old_status"), F.lit(True)))


def alerts_of_polls(changes: DataFrame) -> DataFrame:
    """Changes into the followed statuses, numbered within each poll in arrival order."""
    followed = changes.where(F.col("status").isin(*tr.FOLLOWED_STATUSES))
    placed = number_rows(followed, ["poll_at", *tr.ARRIVAL], "place")
    firsts = placed.groupBy("poll_at").agg(F.min("place").alias("first"))
    numbered = placed.join(F.broadcast(firsts), "poll_at").withColumn(
        "line_no", (F.col("place") - F.col("first") + 1).cast("int"))
    return numbered.drop("place", "first").withColumn("line", tr.alert_line())
