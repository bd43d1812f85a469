"""Every query with reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from spoolhouse.plans import cdc, enrichment, loads, streams, tracking, upkeep
from spoolhouse.plans.sql import ORACLES

QUERIES = {name: fn for mod in (enrichment, cdc, loads, streams, tracking, upkeep)
           for name, fn in vars(mod).items() if name in ORACLES and getattr(fn, "__module__", None) == mod.__name__}


def test_every_reference_has_a_query():
    assert set(QUERIES) == set(ORACLES)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), ORACLES[name], sf001)


ODD_SAMPLE = ["factored_diameter", "fdi_by_job", "lookup_table_checks",
               "cdc_window_changes", "cdc_current_bookmarks",
              "cdc_net_changes", "cdc_scd2_history", "cdc_update_diffs", "merge_upsert", "curate_parts",
              "curate_registry", "parts_full_sync", "cdc_capture_latency", "fdi_status_flow", "job_fdi_history", "cdc_apply_daily",
              "fdi_restate_sizes", "nearest_pipe_size", "part_status_times", "parts_history_with_job"]


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), ORACLES[name], odd)
