"""Physical plans: batch jobs stay in the JVM, push filters to the scan, and read the log once."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from tankwatch import jobs
from tests.conftest import data_dir

TABLES = os.path.join(data_dir(), "sf0.001")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Jobs that write files or checkpoints before returning; their plans are checked through the others.
WRITING = {
    "load_inventory_log", "build_warning_levels", "write_warning_levels", "read_warning_levels",
    "apply_threshold_edits", "export_snapshot", "write_snapshot", "read_snapshot", "merge_alarm_updates",
    "build_tank_master", "write_tank_master", "read_tank_master", "with_ordinal", "natural_sort",
    "order_by_site", "resequence_rows",
}
BATCH_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_run_no_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, TABLES))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_latest_readings_scans_the_log_once_and_limits_before_the_shuffle(spark):
    plan = plan_text(jobs.inventory_snapshot(spark, TABLES))
    assert plan.count("inventory_log.parquet") == 1
    head = plan.split("\n\n")[0]
    assert head.index("WindowGroupLimit") < head.rindex("WindowGroupLimit")
    assert "Partial" in plan and "Final" in plan
    assert "Not(EqualTo(storage_type_id,102))" in plan


def test_day_range_reaches_the_scan(spark):
    plan = plan_text(jobs.readings_between(spark, TABLES))
    assert "GreaterThanOrEqual(last_updated" in plan and "LessThan(last_updated" in plan


def test_alarm_code_tables_are_broadcast(spark):
    plan = plan_text(jobs.alarm_report(spark, TABLES))
    assert plan.count("BroadcastExchange") >= 4


def test_alarm_history_is_cut_at_the_scan(spark):
    plan = plan_text(jobs.alarm_report(spark, TABLES))
    assert "GreaterThanOrEqual(last_updated,2026-03-14T00:00)" in plan
