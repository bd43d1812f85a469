"""Change-capture operators on built logs: windows, bookmarks, state rebuilds, masks."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdc_rows import bookmarks, catalog, log, lsn
from spoolhouse.operators import cdc as C
from spoolhouse.operators import history as H

T0 = dt.datetime(2026, 1, 1)


def _setup(spark, rows, marks):
    objects, tables, cols = catalog(spark, ["a", "b", "c"])
    instances = C.discover_instances(tables, objects)
    registry = C.build_registry(instances, C.captured_column_lists(cols, tables))
    changes = log(spark, rows)
    plans = C.plan_windows(instances, changes, bookmarks(spark, marks))
    return changes, registry, plans


def test_window_bounds_first_run_inclusive_then_exclusive(spark):
    rows = [("a", 1, 1, 2, 10, "x"), ("a", 5, 2, 4, 10, "y"), ("a", 9, 3, 1, 10, None),
            ("b", 3, 4, 2, 20, "x"), ("b", 7, 5, 3, 20, "x"), ("b", 7, 5, 4, 20, "z"), ("b", 7, 5, 4, 20, "z")]
    marks = [("b", "0x" + lsn(3).hex(), T0), ("b", "0x" + lsn(9).hex(), None), ("c", "0x" + lsn(4).hex(), T0)]
    changes, registry, plans = _setup(spark, rows, marks)
    by = {p.cdc_table_name: p for p in plans}
    assert by["a"].first_run and by["a"].lower == lsn(1) and by["a"].upper == lsn(9)
    assert not by["b"].first_run and by["b"].lower == lsn(3)
    assert by["c"].skipped is False and by["c"].lower == lsn(4)
    got = C.window_changes(changes, plans, registry)
    keys = sorted((r["cdc_table_name"], int.from_bytes(r["start_lsn"], "big"), r["operation"]) for r in got.collect())
    # 'a' from its first change inclusive; 'b' after its bookmark, before-images and copies dropped.
    assert keys == [("a", 1, 2), ("a", 5, 4), ("a", 9, 1), ("b", 7, 4)]


def test_bookmark_at_or_above_upper_gives_empty_window_and_keeps_position(spark):
    rows = [("a", 4, 1, 2, 1, "x")]
    changes, registry, plans = _setup(spark, rows, [("a", "0x" + lsn(8).hex(), T0)])
    assert C.window_changes(changes, plans, registry).count() == 0
    out = {r["cdc_table_name"]: r["last_end_lsn_hex"] for r in C.bookmark_rows(spark, plans, T0).collect()}
    assert out["a"] == "0x" + lsn(8).hex()
    assert "b" not in out


def test_system_tables_and_unknown_objects_are_not_discovered(spark):
    objects, tables, cols = catalog(spark, ["a"])
    found = [r["capture_instance"] for r in C.discover_instances(tables, objects).collect()]
    assert found == ["a"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(1, 30), st.sampled_from([1, 2, 3, 4])), min_size=1,
                max_size=25), st.lists(st.integers(1, 30), min_size=1, max_size=4))
def test_consecutive_windows_cover_the_log_once(spark, entries, cuts):
    rows = [(i, p, n, op, n, "s") for n, (i, p, op) in enumerate(entries)]
    objects, tables, cols = catalog(spark, ["a", "b"])
    instances = C.discover_instances(tables, objects)
    registry = C.build_registry(instances, C.captured_column_lists(cols, tables))
    marks = []
    seen = []
    for cut in sorted(set(cuts)) + [31]:
        visible = log(spark, [r for r in rows if r[1] <= cut])
        plans = C.plan_windows(instances, visible, bookmarks(spark, marks) if marks else bookmarks(spark, []))
        seen += [(r["cdc_table_name"], r["seqval"]) for r in C.window_changes(visible, plans, registry).collect()]
        marks += [tuple(r) for r in C.bookmark_rows(spark, plans, T0 + dt.timedelta(days=len(marks))).collect()]
    expected = sorted((i, lsn(n)) for n, (i, p, op) in enumerate(entries) if op != 3)
    assert sorted(seen) == expected


def test_current_bookmark_latest_update_wins(spark):
    b = bookmarks(spark, [("a", "0x01", T0 + dt.timedelta(days=2)), ("a", "0x99", T0),
                          ("b", None, T0 + dt.timedelta(days=1)), ("b", "0X0A", T0), ("c", "", None)])
    got = {r["cdc_table_name"]: r["last_end_lsn"] for r in C.current_bookmarks(b).collect()}
    assert got == {"a": "0x" + "0" * 18 + "01", "b": None, "c": None}


def _brute_scd2(rows):
    """Versions per key computed directly in Python (rows: key, pos, seq, op, valid_from)."""
    out = []
    for key in {r[0] for r in rows}:
        ch = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        version = 0
        for i, r in enumerate(ch):
            if r[3] == 1:
                continue
            version += 1
            nxt = ch[i + 1] if i + 1 < len(ch) else None
            out.append((key, version, r[4], nxt[4] if nxt else None, nxt is None, bool(nxt and nxt[3] == 1)))
    return sorted(out, key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 3000), st.sampled_from([1, 2, 4])),
                min_size=1, max_size=30, unique_by=lambda r: r[1]))
def test_scd2_chunk_stitching_matches_brute_force(spark, entries):
    rows = [(k, p, n, op, T0 + dt.timedelta(minutes=p)) for n, (k, p, op) in enumerate(entries)]
    df = spark.createDataFrame([(k, lsn(p * 300), lsn(s), op, "v", vf) for k, p, s, op, vf in rows],
                               "Id long, start_lsn binary, seqval binary, operation int, Status string, valid_from timestamp")
    # Nine-byte chunks split every 256 positions, so most keys span several chunks. Repeats count once.
    out = H.scd2_history(df.union(df), "Id", ["Status"], chunk_bytes=9)
    got = sorted(((r["Id"], r["version"], r["valid_from"], r["valid_to"], r["is_current"], r["ended_by_delete"])
                  for r in out.collect()), key=str)
    assert got == _brute_scd2(rows)


def test_net_changes(spark):
    rows = [("a", 1, 1, 2, 1, "i"), ("a", 2, 2, 1, 1, None),
            ("a", 1, 3, 2, 2, "i"), ("a", 3, 4, 4, 2, "u"),
            ("a", 1, 5, 4, 3, "u1"), ("a", 2, 6, 1, 3, None),
            ("a", 5, 7, 4, None, "n")]
    got = {r["Id"]: (r["net_operation"], r["Status"]) for r in
           H.net_changes(log(spark, rows), ["capture_instance", "Id"], ["Status"]).collect()}
    assert got == {2: (2, "u"), 3: (1, None), None: (4, "n")}


def test_update_mask_bits(spark):
    from spoolhouse.plans.cdc import _mask_bit
    df = spark.createDataFrame([(b"\x01\x02", 2), (b"\x01\x02", 9), (b"\x01\x02", 1), (b"\x02", 10)],
                               "m binary, n int")
    assert [r[0] for r in df.select(_mask_bit(F.col("m"), F.col("n"))).collect()] == [1, 1, 0, 0]
