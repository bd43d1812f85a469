"""Behaviour choices that differ from a naive reading: each pinned by a small built case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdc_rows import catalog
from spoolhouse.functions.text import clean_name
from spoolhouse.operators import cdc as C
from spoolhouse.operators.lookup import equi_lookup
from spoolhouse.sources.tables import read_path_or_none

UTC = dt.timezone.utc


def test_stop_words_are_matched_literally(spark):
    df = spark.createDataFrame([("Pipe a.b Rack",), ("Pipe axb Rack",)], "n string")
    got = [r[0] for r in df.select(clean_name("n", ["a.b"])).collect()]
    assert got == ["Pipe Rack", "Pipe axb Rack"]


def test_only_a_missing_path_counts_as_missing(spark, tmp_path):
    assert read_path_or_none(spark, str(tmp_path / "nothing_here")) is None
    # A deliberately corrupt table, made up for the test: its only file is not Parquet.
    bad = tmp_path / "not_parquet"
    bad.mkdir()
    (bad / "part-0.parquet").write_text("this is not a parquet file")
    with pytest.raises(Exception):
        df = read_path_or_none(spark, str(bad))
        df.collect()


def test_destinations_of_different_tables_may_not_collide(spark):
    objects = spark.createDataFrame([(1, "a_b", "c", 0), (2, "a", "b_c", 0)],
                                    "object_id int, schema_name string, table_name string, is_ms_shipped int")
    tables = spark.createDataFrame([(1, "x", b"\x00" * 10, True), (2, "y", b"\x00" * 10, True)],
                                   "source_object_id int, capture_instance string, start_lsn binary, supports_net_changes boolean")
    cols = spark.createDataFrame([], "capture_instance string, column_name string, column_id int, column_ordinal int")
    reg = C.build_registry(C.discover_instances(tables, objects), C.captured_column_lists(cols, tables))
    with pytest.raises(ValueError, match="share change destinations"):
        C.assert_no_collisions(reg)


def test_two_instances_of_one_table_share_a_destination(spark):
    objects, tables, cols = catalog(spark, ["a"])
    second = tables.where(F.col("capture_instance") == "a").withColumn("capture_instance", F.lit("a_v2"))
    reg = C.build_registry(C.discover_instances(tables.unionByName(second), objects),
                           C.captured_column_lists(cols, tables))
    C.assert_no_collisions(reg)
    assert reg.select("destination_table").distinct().count() == 1


def test_captured_columns_may_not_clash_with_the_envelope():
    with pytest.raises(ValueError, match="clash"):
        C.check_envelope(["Id", "Operation"])


def test_exact_lookups_keep_row_counts_when_unambiguous(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)] + [(99, None)], "id long, k double")
    dim = spark.createDataFrame([(float(i), f"v{i}") for i in range(5)], "k2 double, v string")
    assert equi_lookup(df, dim, "k", "k2", ["v"]).count() == df.count()
