"""One outbox for a run: every rendered monitor alert, status-change message,
weekly digest and outage alert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import digest as dg
from larkspur.operators import lookup as lk
from larkspur.operators import monitoring as mon
from larkspur.operators import tracking as tr
from larkspur.plans import tracking as tracking_jobs
from larkspur.plans.defaults import DEFAULT_AS_OF
from larkspur.session import warehouse_root
from larkspur.sinks.outbox import to_outbox, write_outbox
from larkspur.sinks.tables import TableStore, run_key
from larkspur.sources.tables import read_table


def run_messages(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """Every message a run at ``as_of`` renders, as outbox rows."""
    t = lambda name: read_table(spark, data_dir, name)
    alerts = mon.monitor_alerts(t("source_events"), t("source_dictionary"), as_of)
    monitor = to_outbox(alerts.withColumn("subject", F.concat_ws(" ", "kind", "source_name")),
                        "metric_alert", "monitoring", as_of, body="message", subject="subject",
                        about=F.concat_ws(" ", "kind", "source_id", "hour_start"))
    lines = tr.alert_lines(tracking_jobs._changes(spark, data_dir, as_of))
    status = to_outbox(tr.alert_message(lines, as_of), "status_alert", "work_items", as_of,
                       body="message")
    ranked = dg.rank_digest(dg.digest_items(t("weekly_work_item_digest"), as_of))
    digest = to_outbox(dg.digest_message(ranked, as_of), "weekly_digest", "email", as_of,
                       body="body", subject="subject")
    health = lk.request_health(lk.chunk_outcomes(t("lookup_replies")))
    outage = to_outbox(health.where("alert"), "outage_alert", "integrations", as_of,
                       body="message")
    return monitor.unionByName(status).unionByName(digest).unionByName(outage)


RUN_MESSAGES = "run_messages"


def outbox_messages(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    store: TableStore | None = None) -> DataFrame:
    """Render the run's messages once, keep them under this run, record in the outbox those whose key it lacks (empty ones never get
    there), and return the run's messages."""
    store = store or TableStore(spark, warehouse_root(spark))
    rendered = store.write_run(run_messages(spark, data_dir, as_of), RUN_MESSAGES, run_key(as_of))
    write_outbox(store, rendered)
    return rendered
