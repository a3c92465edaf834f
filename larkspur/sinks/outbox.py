"""The message outbox: every rendered alert, digest and report of a run.

Messages are recorded, not sent; a delivery service reads the outbox. Each
message has a deterministic key (a SHA-256 of its kind, channel, subject,
body and what it is about), and a message already recorded is never recorded again, so rerunning a
job for the same ``as_of`` adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.dates import ts_literal
from larkspur.sinks.scratch import computed_once
from larkspur.sinks.tables import TableStore

OUTBOX = "outbox"
BUCKET = "key_bucket"
OUTBOX_COLUMNS = ["message_key", "kind", "channel", "subject", "body", "created_at"]


def message_key(kind: Column, channel: Column, subject: Column, body: Column,
                about: Column) -> Column:
    return F.sha2(F.concat_ws("\u001f", F.coalesce(kind, F.lit("")),
                              F.coalesce(channel, F.lit("")),
                              F.coalesce(subject, F.lit("")),
                              F.coalesce(body, F.lit("")), about), 256)


def to_outbox(messages: DataFrame, kind: str, channel: str, as_of: dt.datetime | None,
              body: str = "body", subject: str | None = None,
              created_at: Column | None = None,
              about: Column | None = None) -> DataFrame:
    """Shape rendered messages as outbox rows; rows without text are skipped.

    ``created_at`` is ``as_of`` unless a column is given (e.g. the end of the
    hour an alert is about, for runs over past hours). ``about`` tells apart
    messages that may read the same, such as those of two sources with one name.
    """
    subj = F.col(subject) if subject else F.lit(None).cast("string")
    stamp = created_at if created_at is not None else ts_literal(as_of)
    rows = (messages
            .where(F.col(body).isNotNull() & (F.col(body) != ""))
            .select(F.lit(kind).alias("kind"), F.lit(channel).alias("channel"),
                    subj.alias("subject"), F.col(body).alias("body"),
                    stamp.alias("created_at"),
                    (about if about is not None else F.lit("")).alias("_about")))
    return rows.select(message_key(F.col("kind"), F.col("channel"), F.col("subject"),
                                   F.col("body"), F.col("_about")).alias("message_key"),
                       *[c for c in OUTBOX_COLUMNS if c != "message_key"])


def write_outbox(store: TableStore, rows: DataFrame) -> None:
    """Record the outbox rows that are not recorded yet.

    The outbox is cut into buckets by the first digit of the key, and only those that
    a new message can be in are read.
    """
    bucket = F.concat(F.lit("k"), F.substring("message_key", 1, 1))
    fresh = computed_once(rows.dropDuplicates(["message_key"]).withColumn(BUCKET, bucket), OUTBOX)
    buckets = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
    if buckets:
        store.append_new(fresh, OUTBOX, ["message_key"], partition_by=[BUCKET],
                         existing_filter=F.col(BUCKET).isin(*buckets))
