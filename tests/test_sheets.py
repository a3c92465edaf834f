"""Spreadsheet load jobs against a plain-Python statement of the rules."""

import collections
import datetime as dt

import pandas as pd
import pytest

from larkspur.operators import sheets as sh
from larkspur.plans import sheets as plans
from larkspur.sinks.tables import TableStore
from tests import sheet_model as model

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 2, 24, 9, 4, 30, 123456, tzinfo=UTC)
FOLDERS = ["small_dir", "odd_dir", "mid_dir"]


def _grids(data_dir):
    df = pd.read_parquet(f"{data_dir}/sheet_grids.parquet")
    return [dict(r._asdict()) for r in df.itertuples(index=False)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_verdicts_equal_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, verdicts, _ = model.load(_grids(data_dir))
    got = {r.file_id: (r.verdict, r.reason, list(r.duplicates), list(r.unexpected), list(r.missing))
           for r in plans.sheet_file_verdicts(spark, data_dir).collect()}
    assert got == verdicts


@pytest.mark.parametrize("folder", FOLDERS)
def test_headers_and_rows_equal_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files, _, _ = model.load(_grids(data_dir))
    got = {r.file_id: (list(r.positions), list(r.column_names))
           for r in plans.sheet_headers(spark, data_dir).collect()}
    want = {fid: (f["pos"], f["names"]) for fid, f in files.items() if "pos" in f}
    assert got == want
    n_rows = sum(len(f["pos"]) * (len(f["sheet"]["cells"]) - 1)
                 for f in files.values() if "pos" in f)
    assert plans.sheet_rows(spark, data_dir).count() == n_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_dedup_repair_equal_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, verdicts, rows = model.load(_grids(data_dir))
    cols = model.TARGETS + ["source_file", "file_seq", "row_seq"]
    got = sorted((tuple(r[c] for c in cols) for r in
                  plans.conformed_sheet_rows(spark, data_dir, AS_OF).collect()), key=repr)
    assert got == sorted((tuple(r[c] for c in cols) for r in rows), key=repr)
    counts = collections.Counter(r["record_id"] for r in rows)
    dups = sorted(((r["file_seq"], r["row_seq"]) for r in rows if counts[r["record_id"]] > 1))
    got_dups = sorted((r.file_seq, r.row_seq) for r in
                      plans.duplicate_sheet_records(spark, data_dir, AS_OF).collect())
    assert got_dups == dups
    kept = model.keep_last(rows)
    got_kept = sorted((r.file_seq, r.row_seq) for r in
                      plans.deduplicated_sheet_records(spark, data_dir, AS_OF).collect())
    assert got_kept == sorted((r["file_seq"], r["row_seq"]) for r in kept)
    want_keys = {(r["file_seq"], r["row_seq"]): model.repair(r) for r in kept}
    got_keys = {(r.file_seq, r.row_seq): (r.new_record_id, r.repaired) for r in
                plans.repaired_record_keys(spark, data_dir, AS_OF).collect()}
    assert got_keys == want_keys
    per_key = collections.Counter(k for k, _ in want_keys.values())
    rep = collections.Counter(k for k, f in want_keys.values() if f)
    got_coll = {r.new_record_id: (r.n_rows, r.n_repaired) for r in
                plans.repaired_key_collisions(spark, data_dir, AS_OF).collect()}
    assert got_coll == {k: (n, rep[k]) for k, n in per_key.items() if n >= 2}
    if any(v[0] == "bad" for v in verdicts.values()):
        kinds = collections.Counter(r.kind for r in
                                    plans.sheet_issue_report(spark, data_dir, AS_OF).collect())
        assert kinds["duplicate"] == len(dups)
        assert kinds["bad_file"] == sum(v[0] == "bad" for v in verdicts.values())
    else:
        assert plans.sheet_issue_report(spark, data_dir, AS_OF).count() == 0


def _grid_frame(spark, files):
    rows = [(f"f{i}", f"name{i}", i, title, 0, cells) for i, (title, cells) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id string, file_name string, file_seq int, "
                                       "sheet_title string, sheet_index int, "
                                       "cells array<array<string>>")


def test_edge_cases(spark):
    files = [
        ("Data", [["ID", "", "", "Name", "", "", "", "Tags"], ["p_1", "", "", "a"]]),
        ("Data", [["", "", "", "ID"], ["x", "", "", "y"]]),
        ("Data", [["ID", "Name"]]),
        ("Data", [["ID"], ["p_2"]]),
        ("Data", [["Name", "Type", "type"], ["a", "b", "c"]]),
        ("Data", [["Name", "Foo"], ["a", "b"]]),
        ("data", [["ID", "Name"], ["p_3", "n"]]),
        ("Data", [[" ID ", "Name"], [" a ", "  "]]),
    ]
    grids = _grid_frame(spark, files)
    sheets = sh.choose_worksheets(grids)
    headers = sh.detect_headers(sheets)
    v = {r.file_id: (r.verdict, r.reason, list(r.duplicates), list(r.unexpected))
         for r in sh.file_verdicts(headers).collect()}
    assert v["f0"][0] == "warning"
    assert v["f1"][:2] == ("bad", "Empty sheet")
    assert v["f2"][:2] == ("bad", "Empty sheet")
    assert v["f3"][:2] == ("bad", "Missing required column: record_name")
    assert v["f4"] == ("bad", "Unexpected structure", ["type"], [])
    assert v["f5"] == ("bad", "Unexpected structure", [], ["Foo"])
    assert v["f6"][:2] == ("bad", "Worksheet not found")
    h = {r.file_id: list(r.column_names) for r in headers.where("has_header").collect()}
    assert h["f0"] == ["record_id", "record_name"] and h["f1"] == []
    cells = {(r.file_id, r.col_pos): r.cell_value for r in sh.sheet_rows(headers).collect()}
    assert cells[("f7", 0)] == " a " and cells[("f7", 1)] is None


def test_dedup_keeps_last_and_reports_all(spark):
    keys = ["a_1", None, "a_1", None, "b_1"]
    rows = spark.createDataFrame([(k, "n", 1, i + 1) for i, k in enumerate(keys)],
                                 "record_id string, record_name string, file_seq int, row_seq int")
    kept = sorted(r.row_seq for r in sh.keep_last(rows).collect())
    dups = sorted(r.row_seq for r in sh.duplicate_rows(rows).collect())
    assert kept == [3, 4, 5] and dups == [1, 2, 3, 4]


def test_key_repair_examples(spark):
    rows = spark.createDataFrame([("17", " x_", None, "y"), (" a_1 ", "n", "c", "d")],
                                 "record_id string, record_name string, category string, "
                                 "actuality string")
    got = [r.new_record_id for r in sh.repair_keys(rows).collect()]
    assert got == ["x_y", " a_1 "]


def test_snapshot_load_and_csv_round_trip(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/sheets")
    snap = plans.sheet_snapshot_load(spark, small_dir, AS_OF, store=store)
    rows = snap.collect()
    again = plans.sheet_snapshot_load(spark, small_dir, AS_OF, store=store)
    assert again.count() == len(rows) == store.read_runs(plans.SNAPSHOT).count()
    assert all(r.snapshot_dt == dt.datetime(2025, 2, 24, 9, 4, 30) for r in rows)
    back = plans.snapshot_csv_export(spark, small_dir, AS_OF).collect()
    norm = lambda v: None if v in (None, "") else v
    want = sorted(tuple(norm(r[c]) if c != "snapshot_dt" else "2025-02-24 09:04:30"
                        for c in plans.SNAPSHOT_COLUMNS) for r in rows)
    assert sorted(tuple(r) for r in back) == want


def test_no_loadable_file_fails_after_report(spark, scratch):
    grids = _grid_frame(spark, [("Data", [["ID"], ["p_1"]])])
    folder = f"{scratch}/bad-grids"
    grids.write.mode("overwrite").parquet(f"{folder}/sheet_grids.parquet")
    store = TableStore(spark, f"{scratch}/bad-load")
    with pytest.raises(plans.NoLoadableFiles):
        plans.sheet_snapshot_load(spark, folder, AS_OF, store=store)
    assert store.read_current(plans.ISSUES).count() == 1


def _folder(scratch, name, *grids):
    """A folder with one made-up export per grid."""
    import json
    import os
    folder = f"{scratch}/{name}"
    os.makedirs(folder)
    for n, cells in enumerate(grids):
        with open(f"{folder}/f{n}.json", "w") as out:
            out.write(json.dumps({"file_seq": n, "sheet_title": "Data", "sheet_index": 0, "cells": cells}))
    return folder


def test_target_table_decides_what_fits(spark, scratch):
    store = TableStore(spark, f"{scratch}/own-target")
    store.write_run(spark.createDataFrame([], "Budget int, record_name string, record_id string, Notes string"),
                    "own", "created")
    folder = _folder(scratch, "own-folder",
                     [["ID", "Name", " Budget "], ["a_1", "one", "12"], ["", "two", "x"]],
                     [["ID", "Name", "Region"], ["a_2", "bad: the target has no region", ""]],
                     [["ID", "Name", "notes"], ["a_3", "bad: case counts", ""]],
                     [["Notes", "Name"], [" n ", "three"]])
    got = plans.sheet_folder_load(spark, folder, AS_OF, store, "own")
    assert got.schema.simpleString() == "struct<Budget:int,record_name:string,record_id:string,Notes:string>"
    assert sorted(map(tuple, got.collect()), key=str) == [(12, "one", "a_1", None), (None, "three", "three", " n ")]
    assert store.read_runs("own").count() == 2
    assert {r.file_name for r in store.read_current(plans.ISSUES).where("kind = 'bad_file'").collect()} == {"f1", "f2"}


def test_chosen_kinds_trigger_the_report(spark, scratch):
    header = ["ID", "Name"]
    folder = _folder(scratch, "warned-folder", [header, ["a_1", "x"], ["a_1", "y"]])
    for n, (choice, rows) in enumerate([({}, 0), ({"report_warning_files": True}, 3), ({"report_duplicates": True}, 3),
                                        ({"report_bad_files": False}, 0)]):
        store = TableStore(spark, f"{scratch}/triggers-{n}")
        assert plans.sheet_folder_load(spark, folder, AS_OF, store, **choice).count() == 1
        report = store.path(plans.ISSUES) + "/version=" + store.current_version(plans.ISSUES)
        kinds = "kind string, file_name string, row_seq int"
        assert spark.read.schema(kinds).parquet(report).count() == rows


def test_load_without_any_named_row_is_empty(spark, scratch):
    folder = _folder(scratch, "nameless-folder", [["ID", "Name"], ["a_1", ""]])
    assert plans.sheet_folder_load(spark, folder, AS_OF, TableStore(spark, f"{scratch}/nameless")).count() == 0


def test_issue_report_is_written_by_kind(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/issues")
    rows = plans.sheet_issue_report(spark, small_dir, store=store)
    assert store.read_current(plans.ISSUES).groupBy("kind").count().count() == rows.select("kind").distinct().count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_conflicts_equal_python(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    _, _, rows = model.load(_grids(data_dir))
    records = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["file_seq"], r["row_seq"])):
        if r["record_id"] is not None:
            records[r["record_id"]].append(r)
    want = {}
    for key, own in records.items():
        for c in model.TARGETS:
            given = [r for r in own if r[c] is not None]
            if len({r[c] for r in given}) > 1:
                want[key, c] = (sorted({r[c] for r in given}), own[-1][c], sorted({r["file_seq"] for r in given}))
    store = TableStore(spark, f"{scratch}/conflicts-{folder}")
    got = plans.sheet_record_conflicts(spark, data_dir, store=store).collect()
    assert {(r.record_id, r.column_name): (r.given_values, r.kept_value, r.file_seqs) for r in got} == want
    assert len(got) == len(want) == store.read_current(plans.CONFLICTS).count()
