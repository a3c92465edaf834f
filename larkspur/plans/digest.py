"""Weekly digest jobs over ``weekly_work_item_digest``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import week_subject
from larkspur.operators import digest as dg
from larkspur.plans.tracking import item_observations
from larkspur.session import warehouse_root
from larkspur.sinks.outbox import to_outbox, write_outbox
from larkspur.sinks.tables import TableStore
from larkspur.sources.tables import read_table

DEFAULT_DIGEST_DATE = dt.date(2025, 2, 24)
ITEMS = "weekly_work_item_digest"


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ITEMS)


def _ranked(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return dg.rank_digest(dg.digest_items(_items(spark, data_dir), as_of))


def digest_table_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the digest's work items from the status history and the landed tracker pages.

    The new table replaces the warehouse's ``weekly_work_item_digest`` in one step;
    ``weekly_digest_message`` runs on it when given as ``items``.
    """
    store = store or TableStore(spark, warehouse_root(spark))
    store.publish(dg.items_from_observations(item_observations(spark, data_dir, "item_url", "item_name")), ITEMS)
    return store.read_current(ITEMS)


def weekly_digest_message(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_DIGEST_DATE,
                          store: TableStore | None = None, items: DataFrame | None = None) -> DataFrame:
    """Ranked digest rows with colour and subject; the HTML message goes to
    the outbox (none when no item qualifies). ``items`` replaces the landed table."""
    ranked = _ranked(spark, data_dir, as_of) if items is None else dg.rank_digest(dg.digest_items(items, as_of))
    start, _ = dg.digest_week(as_of)
    store = store or TableStore(spark, warehouse_root(spark))
    run_at = dt.datetime.combine(dg.digest_week(as_of)[1], dt.time(), dt.timezone.utc)
    write_outbox(store, to_outbox(dg.digest_message(ranked, as_of), kind="weekly_digest",
                                  channel="email", as_of=run_at, body="body", subject="subject"))
    return ranked.select("rn", "item_url", "item_name", "created_at", "completed_at", "status",
                         "color", week_subject(F.lit(start)).alias("subject"))


def digest_row_html(spark: SparkSession, data_dir: str,
                    as_of: dt.date = DEFAULT_DIGEST_DATE) -> DataFrame:
    ranked = _ranked(spark, data_dir, as_of)
    return ranked.select("rn", dg.row_html(F.col("rn"), F.col("item_name"), F.col("item_url"),
                                           F.col("status"), F.col("color")).alias("html"))


def week_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.week_subjects(_items(spark, data_dir))


def item_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.item_quarters(_items(spark, data_dir))


# Reference SQL (DuckDB) ---------------------------------------------------------

ITEM_QUARTERS_SQL = """
SELECT DISTINCT CAST(created_at AS DATE) AS created_day,
       CAST(date_trunc('quarter', CAST(created_at AS DATE)) AS DATE) AS quarter_start,
       CAST(quarter(CAST(created_at AS DATE)) AS INTEGER) AS quarter_no
FROM weekly_work_item_digest WHERE created_at IS NOT NULL
"""

_DIGEST_ROWS = """
SELECT row_number() OVER (ORDER BY CASE status WHEN 'completed' THEN 0 WHEN 'in_progress' THEN 1
                                   ELSE 2 END, item_name ASC NULLS LAST, item_url ASC NULLS LAST)
       AS rn, *,
       CASE status WHEN 'completed' THEN '#00B050' WHEN 'in_progress' THEN '#0070C0'
                   ELSE '#E97132' END AS color
FROM weekly_work_item_digest
WHERE (completed_at >= TIMESTAMPTZ '2025-02-17 00:00:00+00'
       AND completed_at < TIMESTAMPTZ '2025-02-24 00:00:00+00')
   OR (completed_at IS NULL AND status IN ('in_progress', 'backlog'))
"""

WEEKLY_DIGEST_MESSAGE_SQL = f"""
SELECT CAST(rn AS INTEGER) AS rn, item_url, item_name, created_at, completed_at, status, color,
       'Work item digest week 3 of February 17.02.2025-21.02.2025' AS subject
FROM ({_DIGEST_ROWS})
"""
