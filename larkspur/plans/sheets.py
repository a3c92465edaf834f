"""Spreadsheet reference-data load jobs over ``sheet_grids``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import sheets as sh
from larkspur.plans.defaults import DEFAULT_AS_OF
from larkspur.session import warehouse_root
from larkspur.sinks.exports import export_csv, read_csv_export
from larkspur.sinks.scratch import computed_once
from larkspur.sinks.tables import RUN_COLUMN, TableStore, run_key
from larkspur.sources.sheets import scan_sheet_folder
from larkspur.sources.tables import read_table

SNAPSHOT = "reference_snapshot"
ISSUES = "reference_load_issues"
CONFLICTS = "reference_record_conflicts"
SNAPSHOT_COLUMNS = sh.TARGET_COLUMNS + sh.PROVENANCE
FOLDER_SNAPSHOT = "folder_snapshot"
EXTRA_COLUMNS = ["Notes", "Budget"]


class NoLoadableFiles(RuntimeError):
    """No spreadsheet passed validation; the issue report was written."""


def _verdicted(spark: SparkSession, data_dir: str, sheet_name: str | None = "Data",
               sheet_index: int = 0) -> DataFrame:
    """One row per file: chosen worksheet, header and verdict, from one scan."""
    sheets = sh.choose_worksheets(read_table(spark, data_dir, "sheet_grids"), sheet_name,
                                  sheet_index)
    return sh.with_verdicts(sh.detect_headers(sheets))


def _conformed(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    return sh.conform_rows(_verdicted(spark, data_dir), as_of)


def sheet_worksheets(spark: SparkSession, data_dir: str, sheet_name: str | None = "Data",
                     sheet_index: int = 0) -> DataFrame:
    sheets = sh.choose_worksheets(read_table(spark, data_dir, "sheet_grids"), sheet_name,
                                  sheet_index)
    return sheets.drop("cells")


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = sh.detect_headers(sh.choose_worksheets(read_table(spark, data_dir, "sheet_grids")))
    return headers.where("has_header").select("file_id", "positions", "raw_names",
                                              "column_names")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.sheet_rows(sh.detect_headers(
        sh.choose_worksheets(read_table(spark, data_dir, "sheet_grids"))))


def sheet_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _verdicted(spark, data_dir).select(*sh.VERDICT_COLUMNS)


def conformed_sheet_rows(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _conformed(spark, data_dir, as_of)


def duplicate_sheet_records(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return sh.duplicate_rows(_conformed(spark, data_dir, as_of))


def deduplicated_sheet_records(spark: SparkSession, data_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return sh.keep_last(_conformed(spark, data_dir, as_of))


def sheet_record_conflicts(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           store: TableStore | None = None) -> DataFrame:
    """Which values of a record contradict each other, and which one the load keeps; replaces the
    report for the owners of the spreadsheets."""
    store = store or TableStore(spark, warehouse_root(spark))
    store.publish(sh.record_conflicts(_conformed(spark, data_dir, as_of)), CONFLICTS)
    return store.read_current(CONFLICTS)


def repaired_record_keys(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    repaired = sh.repair_keys(sh.keep_last(_conformed(spark, data_dir, as_of)))
    return repaired.select("file_seq", "row_seq", "record_id", "new_record_id", "repaired")


def repaired_key_collisions(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return sh.key_collisions(sh.repair_keys(sh.keep_last(_conformed(spark, data_dir, as_of))))


def _publish_report(store: TableStore, report: DataFrame) -> None:
    store.publish(report, ISSUES,
                  write=lambda df, folder: df.write.partitionBy("kind").parquet(folder))


def sheet_issue_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       store: TableStore | None = None) -> DataFrame:
    """The load's issue report, written with one part per kind."""
    verdicted = _verdicted(spark, data_dir)
    report = computed_once(sh.issue_report(verdicted.select(*sh.VERDICT_COLUMNS),
                                           sh.duplicate_rows(sh.conform_rows(verdicted, as_of))), "sheet-issues")
    _publish_report(store or TableStore(spark, warehouse_root(spark)), report)
    return report


def snapshot_rows(conformed: DataFrame, repair_first: bool = False) -> DataFrame:
    """Deduplicate, then repair keys (or the other way round when
    ``repair_first``), in the snapshot table's columns."""
    if repair_first:
        fixed = sh.repair_keys(conformed).withColumn(sh.KEY, F.col("new_record_id"))
        return sh.keep_last(fixed.select(*conformed.columns)).select(*SNAPSHOT_COLUMNS)
    deduped = sh.repair_keys(sh.keep_last(conformed))
    return deduped.withColumn(sh.KEY, F.col("new_record_id")).select(*SNAPSHOT_COLUMNS)


def load_sheets(grids: DataFrame, store: TableStore, target: str, as_of: dt.datetime,
                triggers: tuple[str, ...] = ("bad_file",)) -> DataFrame:
    """Validate, admit, deduplicate, repair and append one stamped snapshot to ``target``.

    The target table's own columns and types decide which files fit; values that a type
    can't hold become NULL. The issue report is written first, if a kind named in
    ``triggers`` occurs. The snapshot is kept under its ``snapshot_dt``, so a retry of the
    run replaces it. When no file can be loaded the job fails after writing the report.
    """
    schema = store.read_runs(target).drop(RUN_COLUMN).schema
    names = [c for c in schema.names if c not in sh.PROVENANCE]
    verdicted = sh.with_verdicts(sh.detect_headers(sh.choose_worksheets(grids)), names + sh.PROVENANCE)
    verdicts = computed_once(verdicted.select(*sh.VERDICT_COLUMNS), "sheet-verdicts")
    # Keys are built from the standard columns, also if the target leaves some out.
    read = names + [c for c in sh.TARGET_COLUMNS if c not in names]
    conformed = computed_once(sh.conform_rows(verdicted, as_of, read), "sheet-rows")
    _publish_report(store, sh.issue_report(verdicts, sh.duplicate_rows(conformed), triggers))
    if verdicts.where(F.col("verdict").isin("good", "warning")).isEmpty():
        raise NoLoadableFiles("no spreadsheet passed validation; see the issue report")
    rows = sh.repair_keys(sh.keep_last(conformed)).withColumn(sh.KEY, F.col("new_record_id"))
    typed = rows.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])
    return store.write_run(typed, target, run_key(sh.snapshot_time(as_of)))


def create_target(store: TableStore, target: str, columns: list[str]) -> None:
    """An empty reference table of text columns, unless the table exists."""
    if not store.runs(target):
        schema = ", ".join(f"`{c}` {'timestamp' if c == 'snapshot_dt' else 'string'}" for c in columns)
        store.write_run(store.spark.createDataFrame([], schema), target, "created")


def sheet_snapshot_load(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        store: TableStore | None = None) -> DataFrame:
    """Load every landed spreadsheet into the reference table with the standard columns."""
    store = store or TableStore(spark, warehouse_root(spark))
    create_target(store, SNAPSHOT, SNAPSHOT_COLUMNS)
    return load_sheets(read_table(spark, data_dir, "sheet_grids"), store, SNAPSHOT, as_of)


def sheet_folder_load(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      store: TableStore | None = None, target: str = FOLDER_SNAPSHOT,
                      report_bad_files: bool = True, report_warning_files: bool = False,
                      report_duplicates: bool = False) -> DataFrame:
    """Load a folder of exported spreadsheets into the ``target`` table.

    The three ``report_`` flags choose what triggers the issue report; it then holds every
    kind. A missing target is created with the standard columns, Notes and Budget.
    """
    store = store or TableStore(spark, f"{warehouse_root(spark)}/sheet_folder")
    create_target(store, target, SNAPSHOT_COLUMNS + EXTRA_COLUMNS)
    chosen = {"bad_file": report_bad_files, "warning_file": report_warning_files,
              "duplicate": report_duplicates}
    return load_sheets(scan_sheet_folder(spark, folder), store, target, as_of,
                       tuple(kind for kind, wanted in chosen.items() if wanted))


def snapshot_csv_export(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        name: str = "reference_snapshot") -> DataFrame:
    """Export the snapshot a load at ``as_of`` produces as CSV files and
    return them read back.

    Each export is a new version of ``exports/<name>`` recorded in its version
    log, so it replaces the earlier export for every reader without deleting
    it while someone may still be copying it.
    """
    exports = TableStore(spark, f"{warehouse_root(spark)}/exports")
    snapshot = snapshot_rows(_conformed(spark, data_dir, as_of))
    version = exports.publish(snapshot, name, write=export_csv)
    return read_csv_export(spark, exports.version_path(name, version), SNAPSHOT_COLUMNS)
