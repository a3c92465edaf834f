"""Validated loading of spreadsheets landed as grids.

``sheet_grids`` holds one row per worksheet: ``file_id, file_name, file_seq,
sheet_title, sheet_index, cells`` where ``cells`` is the grid as typed (the
first inner array is the header). All files are handled in one scan with
array expressions; no loop over files runs on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.dates import to_utc, ts_literal
from larkspur.functions.text import blank_to_null, is_blank, key_is_broken, repair_key, strip_ws
from larkspur.operators.warehouse import latest_per_key

# Header rename map, applied to stripped header text (case-sensitive); in the
# order of the snapshot table's columns.
RENAME = {
    "ID": "record_id", "Name": "record_name", "Category": "category", "Type": "type",
    "Group": "group_name", "Segment": "segment", "Region": "region", "Channel": "channel",
    "Value": "metric_value", "Currency": "metric_currency", "Status": "status_tag",
    "Priority": "priority", "Owner": "owner_name", "Comments": "comments", "Date": "event_date",
    "Actuality": "actuality", "Tags": "tags",
}
TARGET_COLUMNS = list(RENAME.values())
PROVENANCE = ["source_file", "snapshot_dt"]
EXPECTED = TARGET_COLUMNS + PROVENANCE
REQUIRED = "record_name"
KEY = "record_id"
BLANKS_ENDING_HEADER = 3

WORKSHEET_NOT_FOUND = "Worksheet not found"
EMPTY_SHEET = "Empty sheet"
MISSING_REQUIRED = f"Missing required column: {REQUIRED}"
UNEXPECTED = "Unexpected structure"
MISSING_OPTIONAL = "Missing optional columns, will be filled with NaN"


def choose_worksheets(grids: DataFrame, sheet_name: str | None = "Data",
                      sheet_index: int = 0) -> DataFrame:
    """One row per file with the chosen worksheet's title, index and cells.

    With ``sheet_name`` the worksheet titled exactly so is chosen (the first
    by index if several are); otherwise the one at ``sheet_index``. ``found``
    is false for files lacking it. One aggregation per file: worksheets that
    do not match carry no ordering value, so ``min_by`` skips them.
    """
    cond = (F.col("sheet_title") == sheet_name) if sheet_name is not None \
        else (F.col("sheet_index") == sheet_index)
    chosen = F.min_by(F.when(cond, F.struct("sheet_title", "sheet_index", "cells")),
                      F.when(cond, F.col("sheet_index")))
    return (grids.groupBy("file_id")
            .agg(F.min("file_name").alias("file_name"), F.min("file_seq").alias("file_seq"),
                 chosen.alias("w"))
            .select("file_id", "file_name", "file_seq", F.col("w").isNotNull().alias("found"),
                    "w.sheet_title", "w.sheet_index", "w.cells"))


def _rename_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in RENAME.items() for x in kv])


def detect_headers(sheets: DataFrame) -> DataFrame:
    """Add header positions, raw names and standardized names to every file.

    ``has_header`` is false for files without a chosen worksheet or with an
    empty grid; their header columns are NULL. Cells are read left to right;
    an empty or all-white-space cell is blank and the third blank in a row
    ends the header. Names are stripped and renamed by ``RENAME``; other
    names pass through stripped.
    """
    header = F.get(F.col("cells"), 0)
    n = F.size(header)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    blank = lambda p: is_blank(F.get(header, p))
    ends = F.filter(idx, lambda p: (p >= 2) & blank(p) & blank(p - 1) & blank(p - 2))
    stop = F.coalesce(F.get(ends, 0), n)
    has_header = F.col("found") & (F.coalesce(F.size("cells"), F.lit(0)) >= 1)
    positions = F.when(has_header, F.filter(idx, lambda p: (p < stop) & ~blank(p)))
    with_pos = sheets.withColumn("has_header", has_header).withColumn("positions", positions)
    raw = F.transform("positions", lambda p: F.get(header, p))
    renamed = F.transform(raw, lambda x: F.coalesce(F.try_element_at(_rename_map(), strip_ws(x)),
                                                    strip_ws(x)))
    return with_pos.withColumn("raw_names", raw).withColumn("column_names", renamed)


def _data_rows(headers: DataFrame, *keep: str) -> DataFrame:
    """One row per grid row after the header (``row_seq`` from 1)."""
    rows = F.slice("cells", 2, F.greatest(F.size("cells") - 1, F.lit(1)))
    return headers.select(*keep, F.posexplode(rows).alias("r", "row")) \
        .withColumn("row_seq", (F.col("r") + 1).cast("int")).drop("r")


def sheet_rows(headers: DataFrame) -> DataFrame:
    """Every data row of every sheet at every kept header position."""
    rows = _data_rows(headers.where("has_header"), "file_id", "positions", "column_names")
    cells = rows.select("file_id", "row_seq", "row",
                        F.explode(F.arrays_zip(F.col("positions").alias("col_pos"),
                                               F.col("column_names").alias("column_name")))
                        .alias("c"))
    return cells.select("file_id", "row_seq", F.col("c.col_pos").cast("int").alias("col_pos"),
                        F.col("c.column_name").alias("column_name"),
                        blank_to_null(F.get(F.col("row"), F.col("c.col_pos"))).alias("cell_value"))


def _sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def with_verdicts(headers: DataFrame, expected_columns: list[str] = EXPECTED) -> DataFrame:
    """Add each file's verdict (bad, warning or good; first matching check
    wins), its reason and the names behind it. ``expected_columns`` are those of the table
    to load. A verdict depends only on the file's own header row, so this is a projection,
    not a join."""
    names = F.concat(F.coalesce(F.col("column_names"), F.array().cast("array<string>")),
                     F.array(*[F.lit(c) for c in PROVENANCE]))
    expected = F.array(*[F.lit(c) for c in expected_columns])
    dups = _sorted_distinct(F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1))
    unexpected = _sorted_distinct(F.array_except(names, expected))
    missing = _sorted_distinct(F.array_except(expected, names))
    empty = ~F.col("has_header") | (F.size("positions") == 0) | (F.size("cells") <= 1)
    no_required = ~F.array_contains(names, REQUIRED)
    reason = (F.when(~F.col("found"), F.lit(WORKSHEET_NOT_FOUND))
              .when(empty, F.lit(EMPTY_SHEET))
              .when(no_required, F.lit(MISSING_REQUIRED))
              .when((F.size(F.col("d")) > 0) | (F.size(F.col("u")) > 0), F.lit(UNEXPECTED))
              .when(F.size(F.col("m")) > 0, F.lit(MISSING_OPTIONAL)))
    none = F.array().cast("array<string>")
    staged = headers.withColumns({"d": dups, "u": unexpected, "m": missing})
    staged = staged.withColumn("reason", reason)
    return staged.withColumns({
        "verdict": F.when(F.col("reason").isNull(), F.lit("good"))
        .when(F.col("reason") == MISSING_OPTIONAL, F.lit("warning")).otherwise(F.lit("bad")),
        "duplicates": F.when(F.col("reason") == UNEXPECTED, F.col("d")).otherwise(none),
        "unexpected": F.when(F.col("reason") == UNEXPECTED, F.col("u")).otherwise(none),
        "missing": F.when(F.col("reason") == MISSING_OPTIONAL, F.col("m")).otherwise(none),
    }).drop("d", "u", "m")


VERDICT_COLUMNS = ["file_id", "file_name", "file_seq", "verdict", "reason", "duplicates",
                   "unexpected", "missing"]


def file_verdicts(headers: DataFrame) -> DataFrame:
    """One verdict per file."""
    return with_verdicts(headers).select(*VERDICT_COLUMNS)


def snapshot_time(as_of: dt.datetime) -> dt.datetime:
    return to_utc(as_of).replace(microsecond=0)


def conform_rows(verdicted: DataFrame, as_of: dt.datetime,
                 columns: list[str] = TARGET_COLUMNS) -> DataFrame:
    """Rows of good and warned files in the target ``columns``, with provenance.

    ``verdicted`` is the output of ``with_verdicts``. Each grid row becomes a
    map from standardized name to cell; the map is built only for admitted
    files, whose names are unique (a guarding ``when``, so no reordering can
    build it for a file with repeated names).
    """
    admitted = F.col("verdict").isin("good", "warning")
    rows = _data_rows(verdicted.where(admitted).withColumn("admitted", admitted),
                      "file_name", "file_seq", "positions", "column_names", "admitted")
    values = F.transform("positions", lambda p: blank_to_null(F.get(F.col("row"), p)))
    record = F.when(F.col("admitted"), F.map_from_arrays(F.col("column_names"), values))
    wide = rows.select("file_name", "file_seq", "row_seq", record.alias("record"))
    out = wide.select(*[F.try_element_at("record", F.lit(c)).alias(c) for c in columns],
                      F.col("file_name").alias("source_file"),
                      ts_literal(snapshot_time(as_of)).alias("snapshot_dt"),
                      "file_seq", "row_seq")
    return out.where(F.col(REQUIRED).isNotNull())


def union_files(frames: list[DataFrame]) -> DataFrame:
    """Union separately read batches by column name, keeping repeats; columns
    one batch lacks are NULL in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def keep_last(rows: DataFrame) -> DataFrame:
    """The last row per ``record_id`` by file and row order (NULL ids are one
    key); grouped, so a hot key is reduced before it is shuffled."""
    return latest_per_key(rows, [KEY], ["file_seq", "row_seq"])


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Every row whose ``record_id`` occurs more than once (NULL ids count as
    one shared key)."""
    repeated = (rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(F.col(KEY).alias("dup_key")))
    return rows.join(repeated, rows[KEY].eqNullSafe(repeated["dup_key"]), "left_semi")


def record_conflicts(rows: DataFrame) -> DataFrame:
    """Columns in which rows of one record differ, with the value that ``keep_last`` keeps.

    Rows without a ``record_id`` belong to no record. One aggregation; its sets hold only
    the different values and files of a record.
    """
    cells = rows.where(F.col(KEY).isNotNull()).unpivot(
        [KEY, "file_seq", "row_seq"], [c for c in TARGET_COLUMNS if c != KEY], "column_name", "value")
    return (cells.groupBy(KEY, "column_name")
            .agg(F.array_sort(F.collect_set("value")).alias("given_values"),
                 F.max_by(F.struct("value"), F.struct("file_seq", "row_seq")).getField("value").alias("kept_value"),
                 F.array_sort(F.collect_set(F.when(F.col("value").isNotNull(), F.col("file_seq")))).alias("file_seqs"))
            .where(F.size("given_values") > 1))


def repair_keys(rows: DataFrame) -> DataFrame:
    """Add ``new_record_id`` (broken keys rebuilt) and ``repaired``."""
    return rows.withColumns({
        "new_record_id": repair_key(F.col(KEY), F.col("record_name"), F.col("category"),
                                    F.col("actuality")),
        "repaired": key_is_broken(F.col(KEY)),
    })


def key_collisions(repaired: DataFrame) -> DataFrame:
    return (repaired.groupBy("new_record_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("repaired")).alias("n_repaired"))
            .where(F.col("n_rows") >= 2))


def py_list(arr: Column) -> Column:
    """A list of names written as Python does: ``['a', 'b']``."""
    return F.concat(F.lit("["), F.array_join(F.transform(arr, lambda x: F.concat(
        F.lit("'"), x, F.lit("'"))), ", "), F.lit("]"))


def issue_report(verdicts: DataFrame, duplicates: DataFrame,
                 triggers: tuple[str, ...] = ("bad_file",)) -> DataFrame:
    """Bad files, warned files and duplicate rows, once any of the kinds in ``triggers`` occurs.

    Whether one does is decided first with a small job; otherwise the report is empty.
    """
    detail = (F.when(F.col("reason") == UNEXPECTED,
                     F.concat(F.col("reason"), F.lit(": duplicates="), py_list(F.col("duplicates")),
                              F.lit(", unexpected="), py_list(F.col("unexpected"))))
              .when(F.col("verdict") == "warning",
                    F.concat(F.col("reason"), F.lit(": "), py_list(F.col("missing"))))
              .otherwise(F.col("reason")))
    files = verdicts.where(F.col("verdict").isin("bad", "warning")).select(
        F.when(F.col("verdict") == "bad", F.lit("bad_file")).otherwise(F.lit("warning_file"))
        .alias("kind"), "file_name", "file_seq", F.lit(None).cast("string").alias("record_id"),
        F.lit(None).cast("int").alias("row_seq"), detail.alias("detail"))
    dups = duplicates.select(F.lit("duplicate").alias("kind"), F.col("source_file")
                             .alias("file_name"), "file_seq", KEY, "row_seq",
                             F.lit(None).cast("string").alias("detail"))
    report = files.unionByName(dups)
    triggered = bool(triggers) and not report.where(F.col("kind").isin(*triggers)).isEmpty()
    return report if triggered else report.limit(0)
