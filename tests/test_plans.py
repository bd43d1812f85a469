"""Physical-plan checks: pruned and filtered scans, hash joins for lookups, no Python UDFs."""

from __future__ import annotations

import re

import pytest

from spoolhouse.operators import cdc as C
from spoolhouse.plans.inputs import Tables
from spoolhouse.plans import cdc, enrichment, names, tracking


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_band_lookup_is_a_hash_join_not_a_nested_loop(spark, sf001):
    text = plan(enrichment.factored_diameter(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert text.count("BroadcastHashJoin") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(enrichment.fdi_by_material_group(spark, sf001))
    part_scan = [l for l in text.splitlines() if l.startswith("ReadSchema") and "MaterialGroup" in l][0]
    assert "PartModelName" not in part_scan and "Notes" not in part_scan


def test_window_extract_pushes_operation_and_position_filters(spark, sf01):
    text = plan(cdc.cdc_window_changes(spark, sf01))
    pushed = [l for l in text.splitlines() if l.startswith("PushedFilters") and "operation" in l]
    assert pushed and "In(operation" in pushed[0] and "start_lsn" in pushed[0]


def test_top_keys_limit_groups_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(cdc.cdc_hot_keys_top(spark, sf001))


def tree(df) -> str:
    """The steps of a plan, without their details."""
    return plan(df).partition("\n\n")[0]


def _window(spark, sf):
    t = Tables(spark, sf)
    routes = {"dbo_Parts": ("dbo.Parts", "dbo.dbo_parts__changes")}
    return C.window_changes(t.change_log, [C.WindowPlan("dbo_Parts", True, b"", b"\xff", None)], routes)


def test_window_changes_are_dealt_out_before_copies_are_compared(spark, sf001):
    before, _, after = tree(_window(spark, sf001)).partition("- Exchange (")
    assert "HashAggregate" in before and after and "HashAggregate" not in after


def test_window_changes_join_stored_ones_without_another_shuffle(spark, sf001):
    key = list(C.STORE_KEY)
    rows = _window(spark, sf001)
    stored = rows.select(*key).hint("merge")
    assert tree(rows.join(stored, key, "left_anti")).count("- Exchange (") == 2


@pytest.mark.parametrize("query", [cdc.cdc_net_changes, tracking.job_fdi_history], ids=lambda q: q.__name__)
def test_changes_are_dealt_out_before_they_are_grouped(spark, sf001, query):
    lines = query(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(re.match(r"[ :+-]*", line)[0])
    dealt = next(i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line)
    below = lines[dealt + 1:]
    below = below[:next((i for i, line in enumerate(below) if depth(line) <= depth(lines[dealt])), len(below))]
    assert any("FileScan" in line for line in below) and not any("Aggregate" in line for line in below)
