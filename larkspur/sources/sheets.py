"""Scan a folder of landed spreadsheet exports into the grid layout.

Each export file holds one JSON object per worksheet:
``{"sheet_title": ..., "sheet_index": ..., "cells": [[...], ...]}``; the file
is the spreadsheet. A worksheet may also carry the spreadsheet's own ``file_name`` and
``file_seq``. Files whose names match ``pattern`` are read in one scan;
the file name comes from the scan's ``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.session import ensure_utc

WORKSHEET_SCHEMA = "file_name string, file_seq int, sheet_title string, sheet_index int, cells array<array<string>>"


def scan_sheet_folder(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """``file_id, file_name, file_seq, sheet_title, sheet_index, cells`` for
    every worksheet of every export in the folder and those below it.

    ``file_id`` is the file's path. Unless the export says otherwise, ``file_name`` is its
    name without the extension, and ``file_seq`` orders files by modification time, then
    path (numbered over the small table of distinct files).
    """
    ensure_utc(spark)
    raw = (spark.read.schema(WORKSHEET_SCHEMA).option("pathGlobFilter", pattern)
           .option("recursiveFileLookup", "true").json(path)
           .select("*", F.col("_metadata.file_path").alias("file_id"),
                   F.col("_metadata.file_name").alias("base_name"),
                   F.col("_metadata.file_modification_time").alias("modified_at")))
    files = raw.select("file_id", "modified_at").distinct()
    seq = files.select("file_id", F.row_number().over(
        Window.orderBy("modified_at", "file_id")).cast("int").alias("place"))
    return (raw.join(seq, "file_id")
            .select("file_id", F.coalesce("file_name", F.regexp_replace("base_name", r"\.[^.]*$", ""))
                    .alias("file_name"), F.coalesce("file_seq", "place").alias("file_seq"),
                    "sheet_title", "sheet_index", "cells"))
