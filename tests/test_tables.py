"""Tables that several jobs write at the same time."""

import os

from larkspur.plans import sheets
from larkspur.sinks.tables import TableStore


def _unfinished_file(store, folder):
    """What another job that is still writing to the folder would have there."""
    file = f"{store.path(folder)}/_temporary/0/task/part-0.parquet"
    os.makedirs(os.path.dirname(file))
    open(file, "w").close()
    return file


def test_a_write_leaves_the_unfinished_files_of_other_writers_alone(spark, scratch):
    store = TableStore(spark, f"{scratch}/shared-tables")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    unfinished = [_unfinished_file(store, folder) for folder in ("runs/_versions", "messages")]
    store.write_run(rows, "runs", "first")
    store.append(rows, "messages", ["part"])
    assert all(map(os.path.exists, unfinished))
    assert [store.read_runs("runs").count(), store.read("messages").count()] == [2, 2]


def test_rows_appended_without_a_folder_of_their_own_are_still_read(spark, scratch):
    store = TableStore(spark, f"{scratch}/older-tables")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    rows.write.partitionBy("part").parquet(store.path("messages"))
    rows.drop("part").write.parquet(store.path("plain"))
    assert store.read("absent") is None
    for name, by in (("messages", ["part"]), ("plain", None)):
        assert store.read(name).count() == 2
        store.append_new(spark.createDataFrame([(2, "b"), (3, "c")], "x int, part string").select(
            store.read(name).columns), name, ["x"], by)
        assert sorted(r.x for r in store.read(name).collect()) == [1, 2, 3]


def test_a_report_is_replaced_while_another_job_writes_it(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/shared-report")
    unfinished = _unfinished_file(store, f"{sheets.ISSUES}/_versions")
    report = sheets.sheet_issue_report(spark, small_dir, store=store)
    assert os.path.exists(unfinished)
    assert store.read_current(sheets.ISSUES).count() == report.count() > 0
