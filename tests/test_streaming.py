"""Streaming jobs over a change log arriving as several files, with restarts from saved progress."""

from __future__ import annotations

import glob
import shutil

import pytest

from cdc_rows import catalog, log
from spoolhouse.operators import cdc as C
from spoolhouse.session import new_workspace
from spoolhouse.streaming import jobs as S


class Arrivals:
    """A folder that receives one Parquet file per arrival, written by Spark elsewhere first."""

    def __init__(self, tmp_path):
        self.staging = tmp_path / "staging"
        self.folder = tmp_path / "arrivals"
        self.folder.mkdir()
        self.n = 0

    def add(self, df) -> None:
        self.n += 1
        out = self.staging / f"batch{self.n}"
        df.coalesce(1).write.parquet(str(out))
        for i, f in enumerate(glob.glob(str(out / "*.parquet"))):
            shutil.copy(f, str(self.folder / f"log_{self.n}_{i}.parquet"))

    @property
    def source(self):
        return str(self.folder), "log_*.parquet"


def test_stream_capture_is_exactly_once_across_restarts_and_late_copies(spark, tmp_path):
    ws = new_workspace(spark, "t_stream")
    objects, tables, cols = catalog(spark, ["a", "b"])
    registry = C.build_registry(C.discover_instances(tables, objects), C.captured_column_lists(cols, tables), ws.database)
    rows = [("a", p, p, 2 if p % 3 else 4, p % 5, "s") for p in range(1, 30)] + [("b", 7, 99, 1, 3, None)]
    arrivals = Arrivals(tmp_path)
    store, ckpt = f"{ws.location}/store", f"{ws.location}/ckpt"
    arrivals.add(log(spark, rows[:10]))
    S.stream_capture(spark, arrivals.source, registry, store, ckpt)
    # After a restart: later rows, a replayed chunk of earlier ones, and a late row.
    arrivals.add(log(spark, rows[10:] + rows[3:6]))
    S.stream_capture(spark, arrivals.source, registry, store, ckpt)
    S.stream_capture(spark, arrivals.source, registry, store, ckpt)
    stored = S.stored_changes(spark, store)
    expected = sum(1 for r in rows if r[3] != 3)
    assert stored.count() == expected
    assert stored.dropDuplicates(["cdc_table_name", "start_lsn", "seqval", "operation"]).count() == expected


def test_stream_snapshot_ignores_older_late_changes(spark, tmp_path):
    arrivals = Arrivals(tmp_path)
    ws = new_workspace(spark, "t_snap")
    table, ckpt = ws.table("current"), str(tmp_path / "ck")
    arrivals.add(log(spark, [("a", 5, 1, 2, 1, "v5"), ("a", 9, 2, 1, 1, None), ("a", 3, 3, 2, 2, "k3")]))
    S.stream_snapshot(spark, arrivals.source, "a", "Id", ["Status"], table, ckpt)
    assert {r["Id"]: r["Status"] for r in spark.table(table).collect()} == {2: "k3"}
    arrivals.add(log(spark, [("a", 7, 4, 4, 1, "late"), ("a", 8, 5, 4, 2, "k8")]))
    S.stream_snapshot(spark, arrivals.source, "a", "Id", ["Status"], table, ckpt)
    assert {r["Id"]: r["Status"] for r in spark.table(table).collect()} == {2: "k8"}
    assert not (tmp_path / "ck" / "state").exists()


def test_stream_snapshot_keeps_one_row_for_changes_without_a_key(spark, tmp_path):
    arrivals = Arrivals(tmp_path)
    ws = new_workspace(spark, "t_snap_null")
    arrivals.add(log(spark, [("a", 5, 1, 2, None, "v5"), ("a", 6, 2, 2, 1, "k6")]))
    arrivals.add(log(spark, [("a", 4, 3, 2, None, "v4"), ("a", 7, 4, 4, None, "v7")]))
    S.stream_snapshot(spark, arrivals.source, "a", "Id", ["Status"], ws.table("current"), str(tmp_path / "ck"))
    assert sorted(r["Status"] for r in spark.table(ws.table("current")).collect()) == ["k6", "v7"]


def test_streamed_hourly_counts_equal_the_batch_report_over_several_batches(spark, tmp_path):
    import datetime as dt

    from cdc_rows import lsn
    from pyspark.sql import functions as F

    from spoolhouse.functions.timestamps import hour_of
    from spoolhouse.operators.dedupe import distinct_changes

    rows = [("a", p, p, (1, 2, 3, 4)[p % 4], p % 5, "s") for p in range(1, 40)]
    mapping = spark.createDataFrame(
        [(lsn(p), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=17 * p)) for p in range(1, 40)],
        "start_lsn binary, tran_end_time timestamp")
    arrivals = Arrivals(tmp_path)
    # Three arrivals: a late chunk of early rows arrives last, with copies of rows already seen.
    arrivals.add(log(spark, rows[10:25]))
    arrivals.add(log(spark, rows[25:]))
    arrivals.add(log(spark, rows[:10] + rows[12:15]))
    ws = new_workspace(spark, "t_hourly")
    out = f"{ws.location}/counts"
    S.stream_transaction_counts(spark, arrivals.source, mapping, out, str(tmp_path / "ck"))
    assert not (tmp_path / "ck" / "state").exists()  # what was counted is stored, not kept by the stream
    got = sorted(tuple(r) for r in S.hourly_counts(spark, out).select(
        "capture_instance", "hour", "inserts", "updates", "deletes", "transactions").collect())
    ch = distinct_changes(log(spark, rows)).join(mapping, "start_lsn")
    op = F.col("operation")
    expected = sorted(tuple(r) for r in ch.groupBy("capture_instance", hour_of("tran_end_time").alias("hour")).agg(
        F.count(F.when(op == 2, 1)), F.count(F.when(op == 4, 1)), F.count(F.when(op == 1, 1)),
        F.count_distinct("start_lsn")).collect())
    assert got == expected


def test_streamed_curation_keeps_the_newest_version_over_several_batches(spark, tmp_path):
    import datetime as dt

    from spoolhouse.operators.dedupe import latest_per_key
    from spoolhouse.operators.enrich import factored_diameter, size_pairs
    from spoolhouse.operators.normalize import normalize

    def ts(h):
        return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)

    schema = ("Id long, OutsideDiameter double, PartMaterialThickness double, MaterialGroup string, "
              "ModifiedDT timestamp, ingested_at timestamp")
    b1 = [(1, 4.5, 0.2, "Carbon Steel", ts(1), ts(10)), (2, 2.375, 0.1, "Copper", ts(2), ts(10))]
    b2 = [(1, 2.375, 0.1, "stainless steel", ts(3), ts(20)), (3, 9.9, None, None, None, ts(20)),
          (None, 1.0, 1.0, "x", ts(4), ts(20))]
    b3 = [(1, 4.5, 0.2, "Carbon Steel", ts(1), ts(10)), (2, 2.375, 0.1, "Copper", ts(9), ts(5))]
    arrivals = Arrivals(tmp_path)
    for b in (b1, b2, b3):
        arrivals.add(spark.createDataFrame(b, schema))
    sizes = spark.createDataFrame([(2.375, '2"'), (4.5, '4"')], "od_in double, nps string")
    bands = spark.createDataFrame([(0.05, 0.15, 1.0), (0.16, 0.3, 1.5)], "wall_min_in double, wall_max_in double, wall_factor double")
    ws = new_workspace(spark, "t_curate_stream")
    table = ws.table("parts")
    S.stream_curate(spark, arrivals.source, size_pairs(sizes), bands, table, str(tmp_path / "ck"))
    assert not (tmp_path / "ck" / "state").exists()
    got = sorted(tuple(r) for r in spark.table(table).collect())
    everything = normalize(spark.createDataFrame(b1 + b2 + b3, schema))
    batch = factored_diameter(latest_per_key(everything, ["id"], ["ingested_at", "modified_dt"]),
                              size_pairs(sizes), bands)
    assert got == sorted(tuple(r) for r in batch.collect())
    assert len(got) == 3


def test_watermarked_hours_drop_too_late_changes_and_emit_closed_hours_once(spark, tmp_path):
    import datetime as dt

    from cdc_rows import lsn

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    at = {p: base + dt.timedelta(hours=h) for p, h in [(1, 0), (2, 0.5), (3, 5), (4, 9), (5, 9.5), (6, 1.2)]}
    mapping = spark.createDataFrame([(lsn(p), t) for p, t in at.items()], "start_lsn binary, tran_end_time timestamp")
    arrivals = Arrivals(tmp_path)
    arrivals.add(log(spark, [("a", 1, 1, 2, 1, "x"), ("a", 2, 2, 4, 1, "y"), ("a", 3, 3, 4, 2, "z")]))
    arrivals.add(log(spark, [("a", 4, 4, 2, 3, "x")]))
    # Commit hour 1 arrives after the watermark (9h - 2h) has passed it: dropped.
    arrivals.add(log(spark, [("a", 6, 6, 1, 1, None), ("a", 5, 5, 4, 3, "w")]))
    ws = new_workspace(spark, "t_watermark")
    out = f"{ws.location}/hours"
    S.stream_final_hours(spark, arrivals.source, mapping, out, f"{ws.location}/ck", delay="2 hours")
    got = {(r["hour"].hour, r["inserts"], r["updates"], r["deletes"]) for r in spark.read.parquet(out).collect()}
    assert (0, 1, 1, 0) in got and (5, 0, 1, 0) in got
    assert not any(h == 1 for h, *_ in got)
    assert not any(h == 9 for h, *_ in got)


def test_a_table_stored_as_a_folder_streams_like_a_file(spark, sf001, tmp_path):
    import shutil

    from spoolhouse.plans.streams import cdc_stream_snapshot

    for name in ("lsn_time_mapping", "change_tables", "source_objects", "captured_columns"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{sf001}/change_log.parquet").repartition(3).write.parquet(str(tmp_path / "change_log.parquet"))
    parts = cdc_stream_snapshot(spark, str(tmp_path))
    whole = cdc_stream_snapshot(spark, sf001)
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


@pytest.mark.parametrize("name", ["cdc_stream_late_watermark", "cdc_stream_job_workload"])
def test_small_files_share_a_micro_batch(spark, sf001, tmp_path, monkeypatch, name):
    from spoolhouse.plans import streams

    for table in ("lsn_time_mapping", "pipe_sizes", "wall_bands"):
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path)
    spark.read.parquet(f"{sf001}/change_log.parquet").repartition(4).write.parquet(str(tmp_path / "change_log.parquet"))
    queries, run = [], S.run_until_done
    monkeypatch.setattr(S, "run_until_done", lambda query: (queries.append(query), run(query)))
    assert getattr(streams, name)(spark, str(tmp_path)).count() > 0
    assert len({p["batchId"] for p in queries[0].recentProgress if p["numInputRows"]}) == 1
