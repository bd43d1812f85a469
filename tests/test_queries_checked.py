"""Queries without exact SQL: checked against exact counts, brute force or held-out accuracy."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from compare import duck
from spoolhouse.functions.text import STOP_WORDS
from spoolhouse.ml.material import labelled, pipeline
from spoolhouse.plans import cdc, enrichment, names


def test_distinct_keys_per_day_are_within_five_percent(spark, sf01):
    got = cdc.cdc_distinct_keys_per_day_approx(spark, sf01).toPandas()
    exact = duck(sf01).execute("""
        SELECT c.capture_instance, CAST(timezone('UTC', m.tran_end_time) AS DATE) AS day, count(*) AS changes,
               count(DISTINCT c.Id) AS keys
        FROM (SELECT DISTINCT capture_instance, start_lsn, seqval, operation, Id FROM change_log) c
        JOIN lsn_time_mapping m USING (start_lsn) GROUP BY ALL""").df()
    got["day"] = pd.to_datetime(got["day"])
    exact["day"] = pd.to_datetime(exact["day"])
    m = got.merge(exact, on=["capture_instance", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["changes_x"] == m["changes_y"]).all()
    assert ((m["approx_keys"] - m["keys"]).abs() <= 0.05 * m["keys"]).all()


def _rank_ok(values, estimate, q, n):
    ordered = sorted(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_fdi_quantiles_come_from_the_data_near_the_exact_ranks(spark, sf01):
    rows = enrichment.factored_diameter(spark, sf01).where(F.col("factored_diameter_inch").isNotNull()).toPandas()
    for r in enrichment.fdi_quantiles_by_material(spark, sf01).collect():
        vals = rows.loc[rows.material_factor == r["material_factor"], "factored_diameter_inch"].tolist()
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5, len(vals)) and _rank_ok(vals, r["p90"], 0.9, len(vals))


def test_transaction_duration_quantiles(spark, sf01):
    m = spark.read.parquet(f"{sf01}/lsn_time_mapping.parquet").toPandas()
    m["day"] = m["tran_end_time"].dt.tz_convert("UTC").dt.date if m["tran_end_time"].dt.tz is not None \
        else m["tran_end_time"].dt.date
    m["s"] = (m["tran_end_time"] - m["tran_begin_time"]).dt.total_seconds()
    for r in cdc.txn_duration_quantiles(spark, sf01).collect():
        vals = m.loc[m.day == r["day"], "s"].tolist()
        assert r["transactions"] == len(vals)
        assert _rank_ok(vals, r["p50_seconds"], 0.5, len(vals)) and _rank_ok(vals, r["p99_seconds"], 0.99, len(vals))


def test_heavy_hitters_cover_every_key_above_one_percent(spark, sf01):
    counts = duck(sf01).execute("""
        WITH k AS (SELECT capture_instance, Id, count(*) AS n
                   FROM (SELECT DISTINCT capture_instance, start_lsn, seqval, operation, Id FROM change_log
                         WHERE operation IN (1, 2, 4) AND Id IS NOT NULL) GROUP BY capture_instance, Id)
        SELECT *, sum(n) OVER (PARTITION BY capture_instance) AS total FROM k""").df()
    got = {(r["capture_instance"], r["Id"]): r["approx_changes"] for r in cdc.cdc_heavy_hitters(spark, sf01).collect()}
    must = counts[counts.n >= 0.01 * counts.total]
    never = counts[counts.n < 0.005 * counts.total]
    assert all((a, b) in got for a, b in zip(must.capture_instance, must.Id))
    assert not any((a, b) in got for a, b in zip(never.capture_instance, never.Id))


def test_model_name_groups_match_brute_force(spark, sf01):
    from test_functions import _python_clean
    src = spark.read.parquet(f"{sf01}/part_source.parquet").select("PartModelName", "JobNumber").collect()
    groups: dict = {}
    for raw, job in src:
        g = groups.setdefault(_python_clean(raw, STOP_WORDS), [0, set(), set()])
        g[0] += 1
        if raw is not None:
            g[1].add(raw)
        if job is not None:
            g[2].add(job.strip(" "))
    expected = {k: (n, len(r), len(j)) for k, (n, r, j) in groups.items()}
    got = {r["cleaned_name"]: (r["parts"], r["raw_spellings"], r["job_count"])
           for r in names.model_name_groups(spark, sf01).collect()}
    assert got == expected


def test_fuzzy_groups_join_only_near_duplicates(spark):
    listed = [("Pipe Hanger", 9), ("Pipe Hangar", 1), ("pipe hanger", 2), ("Spool Area", 5), ("Supply Area", 4), ("Elbow", 7),
              ("Elbow Wye", 2), ("Level 1", 3), ("Level 11", 3), ("Flange", 6), ("Flannge", 1)]
    got = {r.cleaned_name: r.representative for r in names.near_names(spark.createDataFrame(listed, "cleaned_name string, parts long")).collect()}
    joined = {"Pipe Hangar": "Pipe Hanger", "pipe hanger": "Pipe Hanger", "Flannge": "Flange"}
    assert got == {n: joined.get(n, n) for n, _ in listed}


def test_fuzzy_groups_hold_every_named_part(spark, sf01):
    named = names.name_clean_steps(spark, sf01).where("step6 != ''").count()
    assert names.model_name_fuzzy_groups(spark, sf01).agg(F.sum("parts")).first()[0] == named


def test_material_classifier_on_unrecognised_texts(spark, sf01):
    got = {r.material_group.lower(): r.predicted_factor for r in names.material_text_classifier(spark, sf01).collect()}
    assert "cs" in got and got["cs"] in (None, 1.0)
    assert got["carbon  steel"] == 1.0 and got["ss304"] == 2.0
    assert [got[t] for t in ("copper", "pvc", "cast iron", "galvanized")] == [None] * 4


def test_material_classifier_held_out_accuracy(spark, sf01):
    parts = spark.read.parquet(f"{sf01}/part_source.parquet")
    held_out = F.pmod(F.xxhash64("Id"), F.lit(10)) < 3
    train = labelled(parts.where(~held_out)).where(F.col("label").isNotNull())
    test = labelled(parts.where(held_out)).where(F.col("label").isNotNull())
    model = pipeline().fit(train)
    scored = model.transform(test)
    accuracy = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    assert accuracy >= 0.95, accuracy


def test_forecast_is_a_weighted_seasonal_mean(spark, sf001):
    series = cdc.hourly_change_series(spark, sf001).toPandas()
    got = cdc.change_volume_forecast(spark, sf001, horizon_hours=30, half_life_days=3).toPandas()
    last = series.hour.max()
    assert len(got) == 30 * series.capture_instance.nunique() and got.hour.min() == last + pd.Timedelta(hours=1)
    for r in got.itertuples():
        own = series[(series.capture_instance == r.capture_instance) & (series.hour.dt.hour == r.hour.hour)]
        weight = 0.5 ** ((last - own.hour) // pd.Timedelta(days=1) / 3)
        expected = (weight * own.changes).sum() / weight.sum() if len(own) else 0
        assert abs(r.forecast_changes - expected) < 1e-9 and r.history_days == len(own)
