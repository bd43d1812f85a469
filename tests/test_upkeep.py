"""Upkeep of stored tables: purges, wider types, repairs, refreshes with failing sources; values along an order."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoolhouse.jobs.capture import FOLDER, STORE_KEY, register_tables
from spoolhouse.jobs.purge import purge_landing
from spoolhouse.jobs.refresh import refresh_tables
from spoolhouse.jobs.repair import repair_change_tables
from spoolhouse.operators.digests import differing_ranges
from spoolhouse.operators.ordered import exact_median, nearest_values
from spoolhouse.session import new_workspace
from spoolhouse.sinks.tables import append_path, append_retyped, append_table, common_type, overwrite_table

UTC = dt.timezone.utc
DAY = [dt.datetime(2026, 1, d, tzinfo=UTC) for d in range(1, 29)]


def test_common_types_hold_all_values():
    i, l, f, d, s = T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType(), T.StringType()
    assert [common_type(*p) for p in ((i, l), (f, d), (i, f), (i, d), (T.ShortType(), f), (s, s))] == [l, d, d, d, f, s]
    assert common_type(l, d) is None and common_type(i, s) is None and common_type(l, f) is None


def test_columns_widen_and_bad_batches_write_nothing(spark):
    table = new_workspace(spark, "t_retype").table("t")
    row = lambda value, kind: spark.createDataFrame([(1, value)], f"id int, v {kind}")
    append_retyped(row(7, "int"), table)
    append_retyped(row(1 << 40, "bigint"), table)
    with pytest.raises(TypeError):
        append_retyped(row("x", "string"), table)
    append_retyped(row(None, "smallint"), table)
    assert spark.table(table).dtypes == [("id", "int"), ("v", "bigint")]
    assert sorted(r.v or 0 for r in spark.table(table).collect()) == [0, 7, 1 << 40]


def test_purge_keeps_what_later_loads_need(spark):
    table = new_workspace(spark, "t_purge").table("t")
    rows = [(1, DAY[0], DAY[0]), (1, DAY[0], DAY[0]), (1, DAY[1], DAY[9]), (2, None, DAY[0]), (2, DAY[20], DAY[0]), (2, DAY[2], DAY[5]),
            (3, DAY[3], DAY[20]), (None, None, DAY[0])]
    for r in rows:
        append_table(spark.createDataFrame([r], "id int, changed timestamp, ingested_at timestamp"), table)
    for _ in range(2):
        assert purge_landing(spark, table, "id", "changed", dt.timedelta(days=2)) == 5
        kept = {(r.id, r.changed and r.changed.astimezone(UTC)) for r in spark.table(table).collect()}
        assert kept == {(1, DAY[1]), (2, DAY[20]), (2, DAY[2]), (3, DAY[3]), (None, None)}
        assert len(spark.table(table).inputFiles()) < 3


def test_second_repair_finds_nothing_wrong(spark):
    ws = new_workspace(spark, "t_repair")
    store, name = f"{ws.location}/changes", f"{ws.database}.t__changes"
    log = spark.createDataFrame([("T", bytes([i]), b"\0", 2, i) for i in range(1, 9)] * 2, "capture_instance string, start_lsn binary, seqval binary, operation int, Id long")
    log = log.select("*", F.lit(None).cast("binary").alias("end_lsn"), F.lit(b"\1").alias("update_mask"))
    times = spark.createDataFrame([(bytes([i]), DAY[i % 2]) for i in range(1, 8)], "start_lsn binary, tran_end_time timestamp")
    copies = [("T", bytes([i]), b"\0", 2, DAY[k], name) for i, n in ((1, 3), (2, 1), (20, 2)) for k in range(n)]
    stored = spark.createDataFrame(copies, "cdc_table_name string, start_lsn binary, seqval binary, operation int, ingested_at timestamp, destination_table string")
    append_path(stored.withColumn(FOLDER, F.md5("destination_table")), store, [FOLDER], [])
    register_tables(spark, [name], store, stored.schema)
    totals = lambda rows: tuple(sum(r[c] for r in rows) for c in ("wanted", "stored", "missing", "repeated", "unknown"))
    repair = lambda: repair_change_tables(spark, log, {"T": ("dbo.T", name)}, times, store, DAY[9]).collect()
    assert totals(repair()) == (8, 3, 6, 3, 1)
    assert totals(repair()) == (8, 9, 0, 0, 1)
    rows = spark.table(name).collect()
    assert len(rows) == 9 and {r.Id for r in rows if r.ingested_at.astimezone(UTC) == DAY[9]} == set(range(3, 9))
    assert all(r.ingested_at.astimezone(UTC) == DAY[0] for r in rows if r.Id is None)


def test_faults_are_found_by_keys_alone(spark, monkeypatch):
    from cdc_rows import log
    from spoolhouse.jobs import repair

    ws, compared, find = new_workspace(spark, "t_repair_keys"), [], repair.find_faults
    monkeypatch.setattr(repair, "find_faults", lambda wanted, *rest: (compared.append(wanted.columns), find(wanted, *rest))[1])
    changes = log(spark, [("T", p, p, 2, p, "s") for p in range(1, 5)])
    times = changes.select("start_lsn", F.lit(DAY[0]).alias("tran_end_time"))
    found = repair_change_tables(spark, changes, {"T": ("dbo.T", f"{ws.database}.t")}, times, f"{ws.location}/changes", DAY[1]).collect()
    assert [r.missing for r in found] == [4] and "Status" not in compared[0]
    assert {r.Status for r in spark.table(f"{ws.database}.t").collect()} == {"s"}


def test_equal_sets_have_no_differing_range(spark):
    rows = [("T", bytes([i // 9] * 6 + [i]), b"\0", 2) for i in range(90)]
    frame = lambda r: spark.createDataFrame(r, "cdc_table_name string, start_lsn binary, seqval binary, operation int").select(*STORE_KEY)
    assert differing_ranges(frame(rows * 2), frame(rows)).count() == 0
    assert [r.part for r in differing_ranges(frame(rows), frame(rows[:40] + rows[41:])).collect()] == [bytes([4] * 6)]


def test_failed_source_leaves_the_others_loaded(spark):
    ws = new_workspace(spark, "t_refresh")
    registry = spark.createDataFrame([(f"S{i}", f"t{i}", "overwrite", None, None) for i in range(10)],
                                     "source_table string, destination_table string, load_type string, incremental_column string, key_column string")
    fine = {f"S{i}": lambda i=i: spark.range(i + 1) for i in range(10)}
    broken = fine | {"S4": lambda: spark.read.parquet(f"{ws.location}/missing")}
    run = lambda sources, day: refresh_tables(spark, registry, sources, lambda s: ws.table(s.landing_table), lambda s: ws.table(s.destination_table), None,
                                              ws.table("report"), ws.table("failures"), ws.table("log"), "shop", day)
    assert [r.status for r in run(fine, DAY[0])] == ["loaded"] * 10
    second = run(broken, DAY[1])
    assert [r.status for r in second] == ["loaded"] * 4 + ["failed"] + ["loaded"] * 5 and second[4].rows_curated == 5
    assert spark.table(ws.table("log")).count() == 1 and "missing" in spark.table(ws.table("failures")).first().reason
    assert spark.table(ws.table("report")).count() == 19


def test_nearest_values_and_medians_match_direct_computation(spark):
    rng = random.Random(3)
    listed, asked = [rng.uniform(-9, 9) for _ in range(12)] + [1.0, 2.0, None, float("nan")], [rng.uniform(-30, 30) for _ in range(80)] + [1.5, 1.0, None]
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.value: r.nearest for r in nearest_values(frame(asked), frame(listed), "v").collect()}
    real = sorted(x for x in listed if x is not None and x == x)
    assert got == {a: min(real, key=lambda x: (abs(a - x), x)) for a in asked if a is not None}
    assert {r.nearest for r in nearest_values(frame(asked), frame([None]), "v").collect()} == {None}
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 0.5, rng.uniform(0, 50)])) for _ in range(300)] + [("one", 4.0)]
    got = {r.k: r.median for r in exact_median(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert got == {k: pytest.approx(statistics.median(v for j, v in rows if j == k and v is not None)) for k in ("a", "b", None, "one")}
