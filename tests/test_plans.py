"""Plan shape: filters reach the scan, dimensions are broadcast, aggregates
combine before they shuffle, and Python runs only where it is meant to."""

import pytest

from larkspur.plans import lookup, monitoring, tracking, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_one_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(warehouse.recent_changes(spark, small_dir))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in plan


def test_dimensions_are_broadcast(spark, small_dir):
    plan = plan_of(warehouse.enriched_events(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_metrics_read_four_columns_and_aggregate_partially(spark, small_dir):
    plan = plan_of(monitoring.hourly_source_metrics(spark, small_dir))
    assert "ReadSchema: struct<event_id:bigint,source_id:bigint,status_code:int,created_at:" in plan
    assert plan.count("partial_count") >= 2


@pytest.mark.parametrize("job", [monitoring.hourly_source_metrics, warehouse.enriched_events,
                                 warehouse.hourly_refresh_replay, lookup.attached_lookup_results,
                                 lookup.lookup_chunks, lookup.lookup_reply_rows,
                                 tracking.latest_item_status,
                                 tracking.normalized_tracker_items])
def test_no_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_tracker_parsing_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in plan_of(tracking.normalized_tracker_items(spark, small_dir))


def test_page_has_no_single_task_top_k(spark, small_dir):
    plan = plan_of(lookup.pending_page(spark, small_dir))
    # The range-partitioned sort ran before, into the table that the plan reads.
    assert "TakeOrdered" not in plan and "numbered-rows" in plan


def test_sheet_jobs_have_no_nested_loop_joins(spark, small_dir):
    from larkspur.plans import sheets
    for job in (sheets.sheet_issue_report, sheets.conformed_sheet_rows,
                sheets.sheet_file_verdicts):
        plan = plan_of(job(spark, small_dir))
        assert "NestedLoop" not in plan and "Cartesian" not in plan
