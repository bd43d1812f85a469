"""Replacing stored tables, again and again."""

import os

from pyspark.sql import functions as F

from spoolhouse.session import new_workspace
from spoolhouse.sinks.tables import KEPT_VERSIONS, overwrite_table, replace_table


def test_a_table_can_be_replaced_without_end(spark):
    ws = new_workspace(spark, "replacements")
    table = ws.table("parts")
    overwrite_table(spark.range(3), table)
    for _ in range(40):
        replace_table(spark.table(table).select((F.col("id") + 1).alias("id")), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [40, 41, 42]
    folders = os.listdir(ws.location.removeprefix("file:"))
    assert len(folders) == KEPT_VERSIONS + 1 and max(map(len, folders)) < 40
