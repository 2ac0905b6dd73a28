"""Plan shape: the headline jobs never plan a cartesian product, a nested-loop join or Python
evaluation, filters reach the scans, and the timeline index avoids a global window over rows."""

import re

import pytest

from timeloom import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["genre_density", "bands_table", "frieze_timeline", "member_lineage",
                                  "genre_reliability", "active_groups_by_country", "genre_cooccurrence"])
def test_no_cartesian_or_python(spark, small_dir, name):
    plan = _physical(getattr(jobs, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_columns_are_pruned_at_the_scan(spark, small_dir):
    plan = _physical(jobs.genre_vocabulary(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)", plan)
    assert schemas and all("sort_name" not in s for s in schemas)


def test_timeline_window_is_partitioned(spark, small_dir):
    from timeloom.plans.build import build, load_inputs

    plan = _physical(build(load_inputs(spark, small_dir)).frieze)
    windows = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert windows and all("_b0" in line for line in windows)
