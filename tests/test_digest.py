"""Weekly digest jobs: subjects, ranking, HTML and quarters."""

import calendar
import datetime as dt
import html

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larkspur.functions.dates import week_subject
from larkspur.plans import digest as plans
from tests.conftest import assert_matches_sql, duck_for


@pytest.mark.parametrize("job,sql", [
    (plans.item_quarters, plans.ITEM_QUARTERS_SQL),
    (plans.weekly_digest_message, plans.WEEKLY_DIGEST_MESSAGE_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), duck_for(data_dir), sql)


def python_subject(d: dt.date) -> str:
    """The week-of-month rule, stated in plain Python."""
    w = dt.date(d.year, d.month, 1).weekday()
    w = 0 if w >= 4 else w
    part = f"week {(d.day + w) // 7 + 1} of {calendar.month_name[d.month]}"
    f = d + dt.timedelta(days=4)
    if f.month != d.month:
        e = dt.date(f.year, f.month, 1).weekday()
        if e < 4:
            nxt = f"week 1 of {calendar.month_name[f.month]}"
            part = nxt if e < 2 else f"{part} / {nxt}"
    return f"Work item digest {part} {d:%d.%m.%Y}-{f:%d.%m.%Y}"


def test_subject_examples(spark):
    mondays = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(120)]
    df = spark.createDataFrame([(m,) for m in mondays], "d date")
    got = [r[0] for r in df.select(week_subject(F.col("d"))).collect()]
    assert got == [python_subject(m) for m in mondays]
    examples = {
        dt.date(2024, 1, 1): "Work item digest week 1 of January 01.01.2024-05.01.2024",
        dt.date(2024, 1, 29): "Work item digest week 5 of January / week 1 of February "
                              "29.01.2024-02.02.2024",
        dt.date(2024, 2, 26): "Work item digest week 5 of February 26.02.2024-01.03.2024",
        dt.date(2024, 9, 30): "Work item digest week 1 of October 30.09.2024-04.10.2024",
    }
    for d, want in examples.items():
        assert python_subject(d) == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_week_subjects_cover_created_weeks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    items = pd.read_parquet(f"{data_dir}/weekly_work_item_digest.parquet")
    days = {ts.date() for ts in items.created_at.dropna()}
    want = {d - dt.timedelta(days=d.weekday()) for d in days}
    got = {r.monday: r.subject for r in plans.week_subjects(spark, data_dir).collect()}
    assert set(got) == want
    assert all(got[m] == python_subject(m) for m in got)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_row_html_escapes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {r.rn: r for r in plans.weekly_digest_message(spark, data_dir).collect()}
    esc = lambda v: "None" if v is None else html.escape(v, quote=True).replace("&#x27;", "'")
    for r in plans.digest_row_html(spark, data_dir).collect():
        src = rows[r.rn]
        u = esc(src.item_url)
        assert r.html == (f"<tr><td>{r.rn}. {esc(src.item_name)} <a href=\"{u}\">{u}</a> "
                          f"(<b><span style=\"color:{src.color}\">{esc(src.status)}</span></b>)"
                          "</td></tr>")


def python_items(observations):
    """The same table from a loop over each item's observations in time."""
    once = {}
    for o in observations:
        key = o.item_id, o.updated_at
        if key not in once or [(x is not None, x) for x in o["rank"]] > [(x is not None, x) for x in once[key]["rank"]]:
            once[key] = o
    items = {}
    for (item, at), o in sorted(once.items()):
        status = o.status and "_".join(o.status.lower().split())
        _, _, created, completed, _ = items.get(item, (None, None, at, None, None))
        items[item] = (o.item_url, o.item_name, created, (completed or at) if status == "completed" else None, status)
    return items
