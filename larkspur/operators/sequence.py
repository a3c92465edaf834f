"""Consecutive numbering of rows in a global order, without a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import checkpoint_root, new_run_folder


def number_rows(df: DataFrame, order_by: list, name: str = "row_no") -> DataFrame:
    """Add 1, 2, 3, ... in the order of ``order_by`` (which should be total).

    A window with no partition would pull every row into one task. Instead the
    rows are range-partitioned and sorted, each row takes its position inside
    its partition (``monotonically_increasing_id`` counts up within a
    partition), and a running sum over the small table of partition sizes
    turns positions into global numbers. The sorted rows are written once to
    the shared checkpoint folder, so that sizes and positions are those of the
    same partitions however the sort was split.
    """
    spark = df.sparkSession
    folder = new_run_folder(checkpoint_root(spark), "numbered-rows")
    ordered = (df.orderBy(*order_by)
               .withColumn("_pos", F.monotonically_increasing_id())
               .withColumn("_part", F.spark_partition_id()))
    ordered.write.parquet(folder)
    ordered = spark.read.schema(ordered.schema).parquet(folder)
    sizes = (ordered.groupBy("_part")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    return (numbered
            .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pos", "_part", "_first", "_offset"))
