"""Small built change logs and catalogs for change-capture tests (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = ("capture_instance string, start_lsn binary, end_lsn binary, seqval binary, operation int, "
              "update_mask binary, Id long, Status string")


def lsn(n: int) -> bytes:
    return n.to_bytes(10, "big")


def log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (instance, position, seq, operation, id, status)."""
    return spark.createDataFrame(
        [(i, lsn(p), None, lsn(s), op, b"\x03", k, st) for i, p, s, op, k, st in rows], LOG_SCHEMA)


def catalog(spark: SparkSession, instances: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    objects = spark.createDataFrame([(n, "dbo", f"T{n}", 0) for n in range(len(instances))] + [(99, "sys", "S", 1)],
                                    "object_id int, schema_name string, table_name string, is_ms_shipped int")
    tables = spark.createDataFrame([(n, i, lsn(0), True) for n, i in enumerate(instances)] + [(99, "sys_S", lsn(0), False)],
                                   "source_object_id int, capture_instance string, start_lsn binary, supports_net_changes boolean")
    cols = spark.createDataFrame([(i, c, n + 1, n + 1) for i in instances for n, c in enumerate(["Id", "Status"])],
                                 "capture_instance string, column_name string, column_id int, column_ordinal int")
    return objects, tables, cols


def bookmarks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "cdc_table_name string, last_end_lsn_hex string, updated_at timestamp")
