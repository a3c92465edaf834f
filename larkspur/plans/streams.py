"""Streaming jobs: each reads its table folder as a stream, runs to the end of
the available input and returns what its sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.operators import tracking as tr
from larkspur.session import new_run_folder
from larkspur.sources.tables import read_table, stream_table
from larkspur.streaming import monitor, staged_load, status
from larkspur.streaming.runner import StreamTarget, read_sink, run_available


def hourly_monitor_stream(spark: SparkSession, data_dir: str,
                          target: StreamTarget | None = None) -> DataFrame:
    target = target or StreamTarget.fresh(spark, "hourly_monitor_stream")
    stream = monitor.hourly_monitor_stream(stream_table(spark, data_dir, "source_events"),
                                           read_table(spark, data_dir, "source_dictionary"))
    run_available(stream, target)
    return read_sink(spark, target, monitor.OUTPUT_SCHEMA)


def staged_load_stream(spark: SparkSession, data_dir: str,
                       target: StreamTarget | None = None) -> DataFrame:
    target = target or StreamTarget.fresh(spark, "staged_load_stream")
    stream = staged_load.staged_load_stream(stream_table(spark, data_dir, "source_events"),
                                            read_table(spark, data_dir, "dim_source"),
                                            read_table(spark, data_dir, "dim_category"))
    run_available(stream, target)
    return read_sink(spark, target, staged_load.OUTPUT_SCHEMA)


def status_change_stream(spark: SparkSession, data_dir: str,
                         target: StreamTarget | None = None) -> DataFrame:
    """Per-item status changes as tracker pages arrive.

    The seed (latest history row per item) is aggregated once and stored
    beside the sink; each micro-batch joins that stored table instead of
    aggregating the whole history again.
    """
    target = target or StreamTarget.fresh(spark, "status_change_stream")
    pages = stream_table(spark, data_dir, "tracker_responses")
    observations = tr.normalize_items(tr.tracker_items(pages))
    seed_path = new_run_folder(f"{target.sink}_seed", "start")
    (tr.latest_status(read_table(spark, data_dir, "work_item_status_history"))
     .select("item_id", "status", "updated_at").write.mode("errorifexists").parquet(seed_path))
    latest = spark.read.parquet(seed_path)
    run_available(status.status_change_stream(observations, latest), target)
    return read_sink(spark, target, status.OUTPUT_SCHEMA)
