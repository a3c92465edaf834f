"""Streaming staged load: every newly arrived event version, enriched once.

The stream's checkpoint plays the part of the load watermark table. Event
time is ``updated_at`` with a two-hour lateness allowance: a version arriving
more than two hours behind the latest change seen is dropped, much as the
batch load's two-hour window misses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.warehouse import STAGE2_COLUMNS, enrich_dimensions

LATENESS = "2 hours"
OUTPUT_SCHEMA = ("event_id bigint, source_id bigint, source_name string, category_id bigint, "
                 "category_name string, actor_id bigint, metric_value double, metric_unit string, "
                 "status_code int, created_at timestamp, updated_at timestamp")


def staged_load_stream(events: DataFrame, sources: DataFrame, categories: DataFrame,
                       lateness: str = LATENESS) -> DataFrame:
    versions = (events.where(F.col("updated_at").isNotNull())
                .withWatermark("updated_at", lateness)
                .dropDuplicatesWithinWatermark(["event_id", "updated_at"]))
    return enrich_dimensions(versions, sources, categories).select(*STAGE2_COLUMNS)
