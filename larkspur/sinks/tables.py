"""Tables kept as Parquet folders under one root folder.

Parquet has no transactions, so writes are shaped to be safe under retries:

- ``write_run``: rows of one run are written to a folder of their own and then
  recorded; of a run that was retried, readers take the attempt recorded last,
  also if it had no rows.
- ``publish``: a replaced table is written to a new version folder and only
  then recorded in the table's version log; readers take the newest recorded
  version, so they never see an empty or half-written table.
- ``append_new``: appends only rows whose key the table does not hold yet.
- Every write has a folder of its own, also an append and an entry of the version log.
  A finished write clears the temporary files of its folder, so jobs that wrote to a
  common one at the same time would lose each other's.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import to_utc

VERSION_LOG = "_versions"
VERSION_COLUMN = "version"
RUN_COLUMN = "run_at"
APPEND_COLUMN = "appended"
# Tables may also hold files that were appended beside these folders, without one of their own.
BESIDE_APPENDS = "[!a_.]*"
RUN_FORMAT = "%Y%m%dT%H%M%S%fZ"


def run_key(as_of: dt.datetime) -> str:
    """Name of the run at ``as_of``; names sort as their times do."""
    return to_utc(as_of).strftime(RUN_FORMAT)


def run_time(key: str) -> dt.datetime:
    return dt.datetime.strptime(key, RUN_FORMAT).replace(tzinfo=dt.timezone.utc)


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The table's rows, or None when it was never written."""
        parts = [self._scan(name, folders) for folders in (f"{APPEND_COLUMN}=*", BESIDE_APPENDS)]
        found = [df.drop(APPEND_COLUMN) for df in parts if df is not None]
        return reduce(DataFrame.unionByName, found) if found else None

    def _scan(self, name: str, folders: str) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self.path(name)).parquet(f"{self.path(name)}/{folders}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
               max_records_per_file: int | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/{APPEND_COLUMN}={_new_version()}")

    def write_run(self, df: DataFrame, name: str, run: str) -> DataFrame:
        """Store the rows of one run and return them as stored."""
        folder = f"{self.path(name)}/{RUN_COLUMN}={run}/{VERSION_COLUMN}={_new_version()}"
        df.write.mode("errorifexists").parquet(folder)
        self._record(name, **{RUN_COLUMN: run, VERSION_COLUMN: folder.rpartition("=")[2]})
        return self.spark.read.schema(df.schema).parquet(folder)

    def runs(self, name: str, before: str | None = None) -> dict[str, str]:
        """Each run that wrote the table (before another one) and its last attempt, in order."""
        log = self._log(name)
        if log is None:
            return {}
        if before is not None:
            log = log.where(F.col(RUN_COLUMN) < before)
        latest = log.groupBy(RUN_COLUMN).agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
        return dict(sorted(tuple(r) for r in latest.collect()))

    def read_runs(self, name: str, before: str | None = None) -> DataFrame | None:
        """The rows of all runs (before another one), with their run in ``run_at``; None without runs."""
        folders = [f"{self.path(name)}/{RUN_COLUMN}={run}/{VERSION_COLUMN}={version}"
                   for run, version in self.runs(name, before).items()]
        if not folders:
            return None
        return self.spark.read.option("basePath", self.path(name)).parquet(*folders).drop(VERSION_COLUMN)

    def append_new(self, df: DataFrame, name: str, key: list[str],
                   partition_by: list[str] | None = None, existing_filter=None) -> None:
        """Append the rows of ``df`` whose ``key`` is not in the table yet.

        ``existing_filter`` narrows the rows of the table that can hold a new
        row's key (e.g. a time bound), so the check reads less of it.
        """
        existing = self.read(name)
        fresh = df
        if existing is not None:
            if existing_filter is not None:
                existing = existing.where(existing_filter)
            fresh = df.join(existing.select(*key).distinct(), key, "left_anti")
        self.append(fresh, name, partition_by)

    def publish(self, df: DataFrame, name: str, write=None) -> str:
        """Replace the table in one step: write a new version, then record it.

        ``write(df, folder)`` writes the version (Parquet by default; exports
        pass their own format). Earlier versions are left in place.
        """
        version = _new_version()
        folder = self.version_path(name, version)
        if write is None:
            df.write.mode("errorifexists").parquet(folder)
        else:
            write(df, folder)
        self._record(name, **{VERSION_COLUMN: version})
        return version

    def _record(self, name: str, **entry: str) -> None:
        log = self.spark.createDataFrame([tuple(entry.values())], ", ".join(f"{c} string" for c in entry))
        self.append(log.coalesce(1), f"{name}/{VERSION_LOG}")

    def _log(self, name: str) -> DataFrame | None:
        return self.read(f"{name}/{VERSION_LOG}")

    def version_path(self, name: str, version: str) -> str:
        return f"{self.path(name)}/{VERSION_COLUMN}={version}"

    def current_version(self, name: str) -> str | None:
        log = self._log(name)
        if log is None:
            return None
        row = log.agg(F.max(VERSION_COLUMN).alias("v")).first()
        return row["v"] if row else None

    def read_current(self, name: str) -> DataFrame | None:
        """The newest published version of a replaced table."""
        version = self.current_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(name, version))


def write_table(df: DataFrame, path: str, batch_size: int = 1_000_000) -> bool:
    """Append ``df`` in files of at most ``batch_size`` rows. Empty input
    writes nothing. Returns whether anything was written.

    To replace a table's rows use ``TableStore.publish``, which writes a new
    version instead of deleting the old files first.
    """
    if df.isEmpty():
        return False
    df.write.mode("append").option("maxRecordsPerFile", batch_size).parquet(path)
    return True
