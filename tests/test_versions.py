"""Tables that keep every load's rows: what a load reports, what is current, and how much is written."""

from pyspark.sql import functions as F

from spoolhouse.session import new_workspace
from spoolhouse.sinks.versions import LOAD, VersionedTable


def test_a_load_writes_only_its_own_rows(spark):
    table = VersionedTable(new_workspace(spark, "versions").table("parts"), "id", 3)
    assert table.create(spark.range(1000).select("id", F.lit("first").alias("v"))) == 1000
    files = set(spark.table(table.name).inputFiles())
    load = lambda number, rows: table.merge(spark.createDataFrame(rows, "id long, v string, gone boolean"), number, "gone")
    assert load(1, [(1, "new", False), (2, None, False), (3, "x", True), (5000, "x", True), (2000, "more", None)]) == {"inserted": 1, "updated": 2, "deleted": 1}
    assert load(2, [(3, "back", False), (2000, None, True), (1, "newer", False)]) == {"inserted": 1, "updated": 1, "deleted": 1}
    assert load(3, [(2000, None, True)]) == {"inserted": 0, "updated": 0, "deleted": 0}
    assert files < set(spark.table(table.name).inputFiles())
    assert spark.table(table.name).where(F.col(LOAD) > 0).count() == 4 + 3
    current = table.read(spark)
    assert current.columns == ["id", "v"] and current.count() == 1000
    assert {tuple(r) for r in current.where("v IS NULL OR v <> 'first'").collect()} == {(1, "newer"), (2, None), (3, "back")}
