"""Tables that keep the rows of every load, so that a load writes no more than it brings.

Where each load has keys from everywhere, rewriting the touched parts of a table means rewriting all
of it. Here a load appends its rows under its number, and a mark for each key that it deletes. The
current table is the last row of every key without such a mark. Files are bucketed by key, so stored
rows are never shuffled to find the last ones. One writer per table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.merge import DELETED, INSERTED, UPDATED
from spoolhouse.sinks.tables import _metrics, _observed

LOAD, GONE = "load_number", "is_deleted"


@dataclass(frozen=True)
class VersionedTable:
    """A catalog table with an integer key that is never NULL, in a fixed number of buckets."""

    name: str
    key: str
    buckets: int

    def create(self, df: DataFrame) -> int:
        """Create the table from `df`, which has each key once; returns its rows."""
        data, obs = _observed(df.withColumns({LOAD: F.lit(0), GONE: F.lit(False)}).repartition(self.buckets, self.key))
        data.write.format("parquet").bucketBy(self.buckets, self.key).saveAsTable(self.name)
        return _metrics(obs).get("rows", 0)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return latest_per_key(spark.table(self.name), [self.key], [LOAD]).where(~F.col(GONE)).drop(LOAD, GONE)

    def merge(self, source: DataFrame, load: int, deleted: str) -> dict[str, int]:
        """Put the rows of `source` in place of those of their keys; where `deleted` is true, the key's row goes.

        `source` has each key once, and loads are numbered upwards from 1. Returns the rows inserted, updated and deleted.
        """
        stored = source.sparkSession.table(self.name)
        # The last load of a key and its mark in one number: the greatest is the key's state.
        state = stored.groupBy(self.key).agg(F.max(F.col(LOAD) * 2 + F.col(GONE).cast("int")).alias("__state"))
        rows = source.repartition(self.buckets, self.key).join(state, self.key, "left")
        there, gone = F.coalesce(F.col("__state") % 2 == 0, F.lit(False)), F.coalesce(F.col(deleted), F.lit(False))
        counts = {INSERTED: ~there & ~gone, UPDATED: there & ~gone, DELETED: there & gone}
        data, obs = _observed(rows, [F.count_if(c).alias(a) for a, c in counts.items()])
        data = data.where(there | ~gone).withColumns({LOAD: F.lit(load), GONE: gone})
        data.select(*stored.columns).write.insertInto(self.name)
        got = _metrics(obs)
        return {a: got.get(a, 0) for a in counts}
