"""Tables that cut a long lineage, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larkspur.session import checkpoint_root, new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Later stages start from the files, so a lost executor costs a reread and
    not the work that made them.
    """
    spark = df.sparkSession
    folder = new_run_folder(checkpoint_root(spark), name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
