"""File exports for downstream transfer: CSV and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, folder: str) -> None:
    """UTF-8 CSV with one header line, fields quoted only when they hold a
    comma, quote or line break (inner quotes doubled), values untrimmed and
    NULL as an empty field, written to a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_csv_export(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read an export back with the same conventions, every column as text;
    empty fields and empty quoted strings both read as NULL."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
          .csv(folder))
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def export_json_records(df: DataFrame, folder: str) -> None:
    """One JSON object per line, written to a new folder: NULLs kept, ISO
    timestamps without zone at millisecond precision."""
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS").json(folder))
