"""Merges by key range: same rows as a whole merge, only touched ranges rewritten."""

import pytest
from pyspark.sql import functions as F

from spoolhouse.operators.merge import merge
from spoolhouse.session import new_workspace
from spoolhouse.sinks import ranges as R


def rows_of(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


@pytest.fixture
def table(spark):
    name = new_workspace(spark, "ranges").table("parts")
    start = spark.range(2000).select(F.when(F.col("id") < 1990, F.col("id")).alias("id"), F.concat(F.lit("v"), "id").alias("v"), F.lit(1).alias("n"))
    assert R.create_ranges(start, name, "id", 10) == 2000
    return name


def files_by_range(spark, name):
    found = spark.table(name).select(R.RANGE, F.input_file_name().alias("f")).distinct().collect()
    return {(r[R.RANGE], r.f) for r in found}


def test_upsert_rewrites_the_touched_ranges_only(spark, table):
    batch = spark.createDataFrame([(5, "new", None), (14, None, 2), (15, "b", 2), (1985, "c", 2)], "id long, v string, more int")
    expected = rows_of(merge(R.read_ranges(spark, table), batch, ["id"]))
    before = files_by_range(spark, table)
    got = R.merge_ranges(batch, table)
    assert got == {"ranges": 3, "inserted": 0, "updated": 4, "deleted": 0, "untouched": 26}
    assert {r for r, _ in before - files_by_range(spark, table)} == {0, 1, 198}
    assert rows_of(R.read_ranges(spark, table)) == expected


def test_new_deleted_and_keyless_rows(spark, table):
    changes = spark.createDataFrame([(3, "x", True), (9999, "x", True), (5000, "new", False), (None, "lost", False)] + [(i, "x", True) for i in range(20, 30)],
                                    "id long, v string, gone boolean")
    got = R.merge_ranges(changes, table, deleted="gone")
    assert (got["inserted"], got["deleted"], got["updated"]) == (2, 11, 0)
    stored = R.read_ranges(spark, table)
    assert stored.count() == 2000 + 2 - 11 and stored.where("id BETWEEN 20 AND 29 OR id = 3 OR id = 9999").count() == 0
    assert stored.where("id IS NULL").count() == 11


def test_sync_rewrites_the_ranges_that_differ(spark, table):
    source = R.read_ranges(spark, table).where("id <> 55 AND id < 1900").withColumn("n", F.when(F.col("id") == 777, 3).otherwise(F.col("n")))
    source = spark.createDataFrame(source.collect(), source.schema)
    got = R.merge_ranges(source, table, delete_missing=True)
    assert got["ranges"] == 2 + 9 + 1 and got["deleted"] == 1 + 90 + 10
    assert rows_of(R.read_ranges(spark, table)) == rows_of(source)
    assert R.merge_ranges(source, table, delete_missing=True)["ranges"] == 0


def test_groups_of_rows_are_replaced_together(spark, table):
    rows = spark.createDataFrame([(7, "a", 1), (7, "b", 2)], "id long, v string, n int")
    assert R.replace_groups(rows, table) == 1
    assert R.replace_groups(rows.where("v = 'b'"), table) == 1
    assert [tuple(r) for r in R.read_ranges(spark, table).where("id = 7").collect()] == [(7, "b", 2)]


def test_only_whole_numbers_have_ranges(spark):
    with pytest.raises(ValueError):
        R.create_ranges(spark.createDataFrame([("a",)], "id string"), "nowhere", "id", 10)
