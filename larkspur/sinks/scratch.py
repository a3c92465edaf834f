"""Intermediate results that several steps of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larkspur.session import checkpoint_root, new_run_folder


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, so that its steps
    run once and a lost executor costs a reread only."""
    folder = new_run_folder(checkpoint_root(df.sparkSession), name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
