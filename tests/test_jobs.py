"""Jobs over several runs in fresh work areas: ingest, curation, capture restarts, clean-up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdc_rows import catalog, log
from spoolhouse.jobs import capture as CAP
from spoolhouse.jobs import curate as K
from spoolhouse.jobs.clean import clean_table
from spoolhouse.operators import cdc as C
from spoolhouse.session import new_workspace
from spoolhouse.sinks.tables import append_table, overwrite_table

UTC = dt.timezone.utc
R = [dt.datetime(2026, 5, d, tzinfo=UTC) for d in range(1, 6)]


def _source(spark, rows, extra=False):
    schema = "Id long, Name string, ModifiedDT timestamp" + (", Notes string" if extra else "")
    return spark.createDataFrame(rows, schema)


def test_curate_registry_validates_before_writing(spark):
    ws = new_workspace(spark, "t_validate")
    reg = spark.createDataFrame([("Parts", "p", "merge", None, None), ("Jobs", "j", "upsert", None, None)],
                                "source_table string, destination_table string, load_type string, "
                                "incremental_column string, key_column string")
    landed = _source(spark, [(1, "a", None)]).withColumn("ingested_at", F.lit(R[0]))
    with pytest.raises(ValueError, match="unknown load types"):
        K.curate_registry(spark, reg, lambda s: landed, lambda s: ws.table(s.destination_table), None,
                          ws.table("refresh"), "src", R[0])
    assert not spark.catalog.tableExists(ws.table("p"))
    bad_key = spark.createDataFrame([("X", "x", "merge", None, "Nope")], reg.schema)
    no_id = landed.withColumnRenamed("Id", "Key")
    with pytest.raises(ValueError, match="merge key"):
        K.curate_registry(spark, bad_key, lambda s: no_id, lambda s: ws.table(s.destination_table), None,
                          ws.table("refresh"), "src", R[0])


def test_curate_merge_keeps_newest_per_key_and_records_refresh(spark):
    ws = new_workspace(spark, "t_curate")
    rows = [(1, "old", dt.datetime(2026, 1, 1, tzinfo=UTC), R[0]), (1, "new", dt.datetime(2026, 1, 2, tzinfo=UTC), R[1]),
            (2, "b", None, R[0]), (2, "b", None, R[0]), (None, "x", None, R[1])]
    landed = spark.createDataFrame(rows, "Id long, Name string, ModifiedDT timestamp, ingested_at timestamp")
    reg = spark.createDataFrame([("T", "t", "merge", "ModifiedDT", "Id")],
                                "source_table string, destination_table string, load_type string, "
                                "incremental_column string, key_column string")
    out = K.curate_registry(spark, reg, lambda s: landed, lambda s: ws.table("t"), None, ws.table("refresh"), "src", R[2])
    assert out[0].rows_loaded == 2
    assert sorted((r["id"], r["name"]) for r in spark.table(ws.table("t")).collect()) == [(1, "new"), (2, "b")]
    assert spark.table(ws.table("refresh")).count() == 1


def _capture_inputs(spark, database):
    objects, tables, cols = catalog(spark, ["a", "b"])
    registry = C.build_registry(C.discover_instances(tables, objects), C.captured_column_lists(cols, tables), database)
    rows = [("a", p, p, 2 if p % 3 else 4, p % 4, "s") for p in range(1, 20)] + [("b", 5, 100, 1, 7, None)]
    return registry, log(spark, rows)


@pytest.mark.parametrize("stop_before_bookmarks", [False, True])
def test_capture_restart_stores_each_change_once(spark, stop_before_bookmarks):
    ws = new_workspace(spark, "t_restart")
    registry, changes = _capture_inputs(spark, ws.database)
    marks, store = ws.table("marks"), f"{ws.location}/changes"
    CAP.capture(spark, changes, registry, marks, store, R[0], advance=not stop_before_bookmarks)
    second = CAP.capture(spark, changes, registry, marks, store, R[1])
    destinations = [r.destination_table for r in registry.collect()]
    stored = CAP.change_rows(spark, destinations)
    assert all(spark.table(CAP.catalog_name(d)).count() for d in destinations)
    assert stored.count() == 20
    assert stored.dropDuplicates(["cdc_table_name", "start_lsn", "seqval", "operation"]).count() == 20
    assert {r.cdc_table_name: r.rows_appended for r in second} == {"a": 0, "b": 0}
    assert spark.table(marks).count() == (2 if stop_before_bookmarks else 4)


def test_late_capture_stores_changes_that_bookmarks_have_passed(spark):
    ws = new_workspace(spark, "t_late")
    registry, changes = _capture_inputs(spark, ws.database)
    marks, store = ws.table("marks"), f"{ws.location}/changes"
    seen = changes.where("hex(start_lsn) NOT LIKE '%7'")
    CAP.capture(spark, seen, registry, marks, store, R[0])
    assert {r.rows_appended for r in CAP.capture(spark, changes, registry, marks, store, R[1])} == {0}
    CAP.capture(spark, changes, registry, marks, store, R[1], late=True)
    assert CAP.change_rows(spark, [r.destination_table for r in registry.collect()]).count() == 20
    assert {r.rows_appended for r in CAP.capture(spark, changes, registry, marks, store, R[2], late=True)} == {0}
    with pytest.raises(ValueError, match="already a table"):
        CAP.capture(spark, changes, registry, ws.table("other"), f"{ws.location}/elsewhere", R[0])


def test_capture_reads_only_what_arrived_since_the_last_run(spark):
    ws = new_workspace(spark, "t_arrived")
    registry, changes = _capture_inputs(spark, ws.database)
    marks, store = ws.table("marks"), f"{ws.location}/changes"
    late, newest = F.expr("hex(start_lsn) LIKE '%7'"), F.expr("hex(start_lsn) LIKE '%13'")
    CAP.capture(spark, changes.where(~late & ~newest), registry, marks, store, R[0])
    # Seen rows of the log that were never stored (made up) would be found by a comparison with the whole log.
    log = changes.unionByName(changes.where(late).withColumn("seqval", F.lit(b"\x7f")))
    for stored_again in (False, True):
        got = CAP.capture(spark, log, registry, marks, store, R[1], late=True, arrived=changes.where(late | newest))
        assert any(r.rows_appended for r in got) != stored_again
        stored = CAP.change_rows(spark, [r.destination_table for r in registry.collect()])
        assert stored.count() == 20 and stored.where("seqval = X'7F'").count() == 0


def test_capture_skips_instances_without_changes(spark):
    ws = new_workspace(spark, "t_skip")
    objects, tables, cols = catalog(spark, ["a", "b"])
    registry = C.build_registry(C.discover_instances(tables, objects), C.captured_column_lists(cols, tables), ws.database)
    out = CAP.capture(spark, log(spark, [("a", 1, 1, 2, 1, "x")]), registry, ws.table("m"), f"{ws.location}/c", R[0])
    assert {(r.cdc_table_name, r.rows_appended, r.bookmark_advanced) for r in out} == {("a", 1, True), ("b", None, False)}
    assert spark.table(ws.table("m")).count() == 1


def test_clean_table_rewrites_in_place_keeping_the_original(spark):
    ws = new_workspace(spark, "t_clean")
    table = ws.table("parts")
    overwrite_table(spark.createDataFrame([(1, "xx-Pump pump_export"), (2, None)], "Id long, Name string"), table)
    clean_table(spark, table, "Name", "name_cleaned")
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == [(1, "xx-Pump pump_export", "Pump"), (2, None, None)]


def test_append_widens_stored_table_before_adding_rows(spark):
    ws = new_workspace(spark, "t_widen")
    table = ws.table("raw")
    overwrite_table(spark.createDataFrame([(1, "a")], "Id long, A string"), table)
    append_table(spark.createDataFrame([("n", 2, "b")], "Notes string, Id long, A string"), table)
    assert spark.table(table).columns == ["Id", "A", "Notes"]
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a", None), (2, "b", "n")]


def test_failed_replacement_keeps_the_old_rows(spark):
    from spoolhouse.session import new_workspace
    from spoolhouse.sinks.tables import overwrite_table, replace_table

    name = new_workspace(spark, "replace").table("t")
    overwrite_table(spark.range(5), name)
    with pytest.raises(Exception):
        replace_table(spark.table(name).selectExpr("CAST(raise_error('stop') AS bigint) AS id"), name)
    assert spark.table(name).count() == 5
    assert replace_table(spark.table(name).selectExpr("id + 1 AS id", "'x' AS added"), name) == 5
    assert {tuple(r) for r in spark.table(name).collect()} == {(i, "x") for i in range(1, 6)}


def test_curation_keeps_target_columns_and_syncs_to_the_newest_batch(spark):
    from spoolhouse.jobs.curate import curate_table
    from spoolhouse.jobs.registry import TableSpec
    from spoolhouse.session import new_workspace
    from spoolhouse.sinks.tables import replace_table

    name = new_workspace(spark, "sync").table("t")
    rows = [(1, "a", "2026-11-01 05:30:00Z"), (2, "b", "2026-11-01 05:30:00Z"), (1, "c", "2026-11-01 06:30:00Z")]
    landed = spark.createDataFrame(rows, "Id long, v string, at string").selectExpr("Id", "v", "CAST(at AS timestamp) AS ingested_at")
    spec = TableSpec("Parts", "t", "merge", None, "Id")
    curate_table(spark, landed.where("v != 'c'"), spec, name, None)
    replace_table(spark.table(name).selectExpr("*", "'note' AS note"), name)
    curate_table(spark, landed, spec, name, None)
    assert [(r.id, r.v, r.note) for r in spark.table(name).collect()] == [(1, "c", "note")]


def test_newest_value_is_exact_in_the_repeated_autumn_hour(spark, monkeypatch):
    import time

    from spoolhouse.functions.timestamps import newest_value

    df = spark.sql("SELECT explode(array(TIMESTAMP'2026-11-01 05:30:00Z', TIMESTAMP'2026-11-01 06:30:00Z')) AS t")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        mark = newest_value(df, "t")
        assert df.where(F.col("t") == F.lit(mark)).count() == 1 and df.where(F.col("t") > F.lit(mark)).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_changes_are_written_without_another_shuffle(spark, monkeypatch):
    from cdc_rows import log
    from spoolhouse.jobs import capture as CAP
    from spoolhouse.session import new_workspace
    from test_plans import tree

    ws, written, append = new_workspace(spark, "t_one_shuffle"), [], CAP.append_path
    monkeypatch.setattr(CAP, "append_path", lambda rows, *rest: (written.append(tree(rows)), append(rows, *rest))[1])
    changes = log(spark, [("a", p, p, 2, p, "s") for p in range(1, 9)])
    got = CAP.capture(spark, changes, {"a": ("dbo.A", f"{ws.database}.a")}, ws.table("marks"), f"{ws.location}/store", dt.datetime(2026, 3, 1))
    assert [r.rows_appended for r in got] == [8] and written[0].count("- Exchange (") == 1
