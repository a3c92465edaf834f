"""Starting a stream into a Parquet sink and running it to the end of its input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from larkspur.session import checkpoint_root, new_run_folder, warehouse_root


@dataclass
class StreamTarget:
    """Where a stream writes (``sink``) and keeps its progress (``checkpoint``)."""

    sink: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamTarget":
        run = new_run_folder("", name).strip("/")
        return cls(sink=f"{warehouse_root(spark)}/streams/{run}",
                   checkpoint=f"{checkpoint_root(spark)}/{run}")


def run_available(stream: DataFrame, target: StreamTarget, query_name: str | None = None,
                  output_mode: str = "append") -> None:
    """Process everything available now, then stop (a restart resumes from
    the checkpoint)."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", target.sink).option("checkpointLocation", target.checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, target: StreamTarget, schema: str) -> DataFrame:
    """Rows committed to the sink (its metadata log lists committed files only)."""
    try:
        return spark.read.parquet(target.sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)
