"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "larkspur.warehouse.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hour buckets, date parts and text renderings of timestamps all follow the
    session zone; every job in this library is defined on UTC hours and days.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the tables the jobs write (stages, snapshots, outbox).

    ``larkspur.warehouse.dir`` wins; otherwise Spark's own
    ``spark.sql.warehouse.dir``, which on a cluster names shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme(root).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    Read from the session: ``spark.checkpoint.dir`` names the cluster's shared
    checkpoint folder. Without it the warehouse folder is used, which is shared
    storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    return _strip_scheme(root).rstrip("/")


def new_run_folder(root: str, name: str) -> str:
    """A fresh, unique folder below ``root`` for one run of a job."""
    return f"{root}/{name}/run-{uuid.uuid4().hex}"
