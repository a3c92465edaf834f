"""Streaming hourly source metrics.

Event time is ``created_at`` with a four-minute lateness allowance; each
source-hour is emitted once, when the watermark passes its end, and rows for
an hour already emitted are dropped. The distinct-event count is a chained
aggregation (per source, hour and event, then per source and hour), so state
holds one small row per event of the open hours instead of one growing set
per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.monitoring import ERROR, SUCCESS, add_rates, label_sources

LATENESS = "4 minutes"
OUTPUT_SCHEMA = ("source_id bigint, source_name string, hour_start timestamp, cnt_total bigint, "
                 "cnt_success bigint, cnt_errors bigint, error_share double, success_rate double, "
                 "rate_class string")


def hourly_monitor_stream(events: DataFrame, dictionary: DataFrame,
                          lateness: str = LATENESS, threshold: float = 0.1) -> DataFrame:
    """Closed source-hours with labelled metrics, from a stream of events."""
    timed = (events.where(F.col("created_at").isNotNull())
             .withWatermark("created_at", lateness))
    per_event = (timed.groupBy(F.window("created_at", "1 hour").alias("event_hour"),
                               "source_id", "event_id")
                 .agg(F.count(F.when(F.col("status_code") == SUCCESS, 1)).alias("n_success"),
                      F.count(F.when(F.col("status_code") == ERROR, 1)).alias("n_errors")))
    per_hour = (per_event.groupBy(F.window(F.window_time("event_hour"), "1 hour").alias("hour"),
                                  "source_id")
                .agg(F.count(F.lit(1)).alias("cnt_total"),
                     F.sum("n_success").alias("cnt_success"),
                     F.sum("n_errors").alias("cnt_errors")))
    metrics = add_rates(per_hour.select("source_id", F.col("hour.start").alias("hour_start"),
                                        "cnt_total", "cnt_success", "cnt_errors"), threshold)
    return (label_sources(metrics, dictionary)
            .select("source_id", "source_name", "hour_start", "cnt_total", "cnt_success",
                    "cnt_errors", "error_share", "success_rate", "rate_class"))
