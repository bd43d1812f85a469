"""Streaming capture, hourly counts, live snapshots and continuous curation.

Sources are given as (folder, file glob) or (folder, file glob, bytes): the Parquet files
of a folder that match the glob, read in arrival order. A micro-batch takes one file or, with
a number of bytes, as many files as hold that much. Each micro-batch has a fixed cost, so
a source with many small files wants `BATCH_BYTES`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spoolhouse.functions.timestamps import hour_of
from spoolhouse.jobs.capture import FOLDER, KEY_SCHEMA, STORE_KEY, check_names, register_tables
from spoolhouse.operators import cdc as C
from spoolhouse.operators.dedupe import CHANGE_KEY, latest_per_key
from spoolhouse.operators.enrich import factored_diameter
from spoolhouse.operators.merge import replace_key_groups
from spoolhouse.operators.normalize import normalize
from spoolhouse.operators.ordered import LOG_ORDER
from spoolhouse.sinks.ranges import RANGE, create_ranges, keep_newest_rows, replace_ranges
from spoolhouse.sinks.tables import overwrite_table, replace_table
from spoolhouse.sources.tables import read_path_or_none

BATCH_ID = "batch_id"
COUNTED_SCHEMA = "capture_instance string, start_lsn binary, seqval binary, operation int"
Source = tuple[str, str] | tuple[str, str, int]
#: Compressed input of a micro-batch that keeps a small cluster busy for longer than the batch costs to start.
BATCH_BYTES = 1 << 28


def read_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                batch_bytes: int | None = None) -> DataFrame:
    """The Parquet files, or folders of such files, that match `file_glob` in a folder, as a stream."""
    path = f"{folder}/{file_glob}*"
    schema = spark.read.parquet(path).schema
    size = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {"maxFilesPerTrigger": 1}
    return spark.readStream.schema(schema).options(**size).parquet(path)


def run_until_done(query: StreamingQuery) -> None:
    """Block until every available input is processed, then stop the query."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def _refresh(spark: SparkSession, table: str) -> None:
    """Micro-batches replace the table from the stream's own session; drop this session's stale listing."""
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)


def _epoch_writer(path: str, partition_by: Sequence[str] = ()):
    """foreachBatch writer that overwrites only its own batch's partitions (idempotent replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, BATCH_ID).parquet(path))
    return write


def _unseen(batch: DataFrame, batch_id: int, key: Sequence[str], store_path: str, key_schema: str) -> DataFrame:
    """One row for each change of a micro-batch that no earlier one has stored.

    Only stored changes between the batch's lowest and highest position are looked at.
    """
    new = batch.repartition(*key).dropDuplicates(list(key))
    stored = read_path_or_none(batch.sparkSession, store_path, schema=f"{key_schema}, {BATCH_ID} long")
    if stored is None:
        return new
    lowest, highest = batch.agg(F.min("start_lsn"), F.max("start_lsn")).first()
    earlier = stored.where((F.col(BATCH_ID) < batch_id) & F.col("start_lsn").between(F.lit(lowest), F.lit(highest)))
    return new.join(earlier.select(*key), list(key), "left_anti").select(*batch.columns)


def stream_capture(spark: SparkSession, source: Source, registry: DataFrame, store_path: str,
                   checkpoint: str) -> None:
    """Write each row change of a registry instance once to its change table.

    A micro-batch leaves out what earlier ones stored, so a change is stored once however late it
    arrives, and the stream keeps no state that grows with the log.
    """
    routes = F.broadcast(registry.select("cdc_table_name", "source_table_name", "destination_table"))
    log = read_stream(spark, *source)
    captured = C.captured_columns_of(log)
    C.check_envelope(captured)
    changes = (log.where(F.col("operation").isin(*C.ROW_CHANGES))
               .join(routes, log["capture_instance"] == routes["cdc_table_name"], "inner")
               .select(*captured, *C.ENVELOPE, *C.LINEAGE)
               .withColumn("ingested_at", F.current_timestamp()).withColumn(FOLDER, F.md5("destination_table")))
    names = sorted({destination for _, destination in C.routes_of(registry).values()})
    check_names(spark, names, store_path)
    append = _epoch_writer(store_path, [FOLDER])

    def write_new(batch: DataFrame, batch_id: int) -> None:
        append(_unseen(batch, batch_id, STORE_KEY, store_path, KEY_SCHEMA), batch_id)

    query = (changes.writeStream.foreachBatch(write_new)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)
    register_tables(spark, names, store_path, changes.schema)


def stored_changes(spark: SparkSession, store_path: str) -> DataFrame:
    """All destination tables of a streaming capture, without batch bookkeeping."""
    return spark.read.parquet(store_path).drop(BATCH_ID, FOLDER, "ingested_at")


def stream_transaction_counts(spark: SparkSession, source: Source, mapping: DataFrame, out_path: str,
                              checkpoint: str) -> None:
    """Keep per-(instance, hour, transaction) change counts current as changes stream in.

    A micro-batch adds the counts of those changes that no earlier one had, late ones included. The
    changes counted so far are stored beside the counts, so the stream itself keeps no state.
    """
    log = read_stream(spark, *source).select(*CHANGE_KEY)
    times = mapping.select("start_lsn", "tran_end_time")
    seen, op = f"{out_path}/changes", F.col("operation")
    keep, add = _epoch_writer(seen), _epoch_writer(f"{out_path}/counts")

    def count_new(batch: DataFrame, batch_id: int) -> None:
        keep(_unseen(batch, batch_id, CHANGE_KEY, seen, COUNTED_SCHEMA), batch_id)
        new = batch.sparkSession.read.schema(f"{COUNTED_SCHEMA}, {BATCH_ID} long").parquet(seen).where(F.col(BATCH_ID) == batch_id)
        per_transaction = new.groupBy("capture_instance", "start_lsn").agg(
            F.count_if(op == C.INSERT).alias("inserts"), F.count_if(op == C.AFTER_IMAGE).alias("updates"),
            F.count_if(op == C.DELETE).alias("deletes"))
        add(per_transaction.join(times, "start_lsn").withColumn("hour", hour_of("tran_end_time")).drop("tran_end_time"), batch_id)

    query = (log.writeStream.foreachBatch(count_new)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


def hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current hourly counts from the streamed counts per transaction."""
    kinds = ["inserts", "updates", "deletes"]
    total = [F.sum(kind).alias(kind) for kind in kinds]
    # A transaction has a row for each micro-batch that brought changes of it.
    transactions = spark.read.parquet(f"{out_path}/counts").groupBy("capture_instance", "hour", "start_lsn").agg(*total)
    return transactions.groupBy("capture_instance", "hour").agg(*total, F.count(F.lit(1)).alias("transactions"))


def stream_final_hours(spark: SparkSession, source: Source, mapping: DataFrame, out_path: str,
                       checkpoint: str, delay: str = "2 hours") -> None:
    """Hourly counts by commit time, emitted once per hour when the watermark passes it.

    Changes whose commit time is older than the watermark when they arrive are dropped.
    """
    log = read_stream(spark, *source).select(*CHANGE_KEY)
    times = mapping.select("start_lsn", "tran_end_time")
    op = F.col("operation")
    timed = (log.join(times, "start_lsn", "inner").withWatermark("tran_end_time", delay)
             .dropDuplicatesWithinWatermark(list(CHANGE_KEY)))
    counts = (timed.groupBy("capture_instance", F.window("tran_end_time", "1 hour").alias("w"))
              .agg(F.count(F.when(op == C.INSERT, 1)).alias("inserts"),
                   F.count(F.when(op == C.AFTER_IMAGE, 1)).alias("updates"),
                   F.count(F.when(op == C.DELETE, 1)).alias("deletes"),
                   F.count(F.lit(1)).alias("changes"))
              .select("capture_instance", F.col("w.start").alias("hour"), "inserts", "updates", "deletes",
                      "changes"))
    query = (counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


def _beside(table: str, suffix: str) -> str:
    """The name of a table's companion in the same database."""
    database, dot, name = table.rpartition(".")
    return f"{database}{dot}`{name.strip('`')}{suffix}`"


def stream_snapshot(spark: SparkSession, source: Source, instance: str, key: str, values: Sequence[str],
                    table: str, checkpoint: str, keys_per_range: int = 1 << 20) -> None:
    """Maintain the current-state table of one instance's rows, updated after every micro-batch.

    A companion table, `<table>__last`, holds every key's last change in log order, deletes included, so an
    older change arriving late never wins, and a delete stays a delete. Both tables are kept in ranges of
    whole-number keys, of which a micro-batch rewrites those it touches; the stream itself keeps no state.
    """
    log = read_stream(spark, *source)
    changes = (log.where((F.col("capture_instance") == instance) & F.col("operation").isin(*C.ROW_CHANGES))
               .select(key, *LOG_ORDER, *values))
    current = lambda rows: rows.where(F.col("operation") != C.DELETE).select(key, *values, F.col("start_lsn").alias("as_of_lsn"), RANGE)
    last_table = _beside(table, "__last")
    if not spark.catalog.tableExists(last_table):
        create_ranges(spark.createDataFrame([], changes.schema), last_table, key, keys_per_range)
    if not spark.catalog.tableExists(table):
        current(spark.table(last_table)).write.partitionBy(RANGE).format("parquet").saveAsTable(table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = keep_newest_rows(batch, last_table, list(LOG_ORDER))
        replace_ranges(current(batch.sparkSession.table(last_table).where(F.col(RANGE).isin(touched))), table, touched)

    query = (changes.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)
    _refresh(spark, last_table)
    _refresh(spark, table)


def stream_curate(spark: SparkSession, source: Source, pairs: DataFrame, bands: DataFrame, table: str,
                  checkpoint: str, key: str = "id") -> None:
    """Upsert streamed landing rows into the curated table, keeping the newest version per key.

    A row replaces the stored one only when its (ingested_at, modified_dt, other
    values) is greater, so repeats and late older versions change nothing. The stored
    rows are all that it compares with: the stream itself keeps no state.
    """
    rows = normalize(read_stream(spark, *source)).where(F.col(key).isNotNull())
    order, columns = ["ingested_at", "modified_dt"], rows.columns
    version = F.struct(*order, *[c for c in columns if c != key and c not in order])

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = latest_per_key(batch, [key], order)
        if not session.catalog.tableExists(table):
            overwrite_table(factored_diameter(newest, pairs, bands), table)
            return
        stored = session.table(table).groupBy(key).agg(F.max(version).alias("stored_version"))
        newer = F.col("stored_version").isNull() | (version > F.col("stored_version"))
        enriched = factored_diameter(newest.join(stored, key, "left").where(newer).select(*columns), pairs, bands)
        replace_table(replace_key_groups(session.table(table), enriched, [key]), table)

    query = (rows.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)
    _refresh(spark, table)


def stream_enrich(spark: SparkSession, source: Source, pairs: DataFrame, bands: DataFrame, out_path: str,
                  checkpoint: str) -> None:
    """Normalise and enrich every streamed landing row (no deduplication) into a Parquet sink."""
    rows = normalize(read_stream(spark, *source))
    enriched = factored_diameter(rows, pairs, bands)
    query = (enriched.writeStream.outputMode("append").format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)


WORKLOAD_VALUES = ("JobNumber", "OutsideDiameter", "PartMaterialThickness", "MaterialGroup")


def stream_job_workload(spark: SparkSession, source: Source, instance: str, pairs: DataFrame, bands: DataFrame,
                        parts_table: str, totals_table: str, checkpoint: str, keys_per_range: int = 1 << 17) -> None:
    """Keep each job's part count and factored-diameter total current while part changes stream in.

    `parts_table` holds every part's last change, deletes included, in ranges of ids. A micro-batch
    rewrites the ranges it touches, then their totals per job. Both follow from the stored rows
    alone, so a late, repeated or replayed change alters nothing, and the stream itself keeps no state.
    """
    log = read_stream(spark, *source)
    changes = log.where((F.col("capture_instance") == instance) & F.col("operation").isin(*C.ROW_CHANGES) & F.col("Id").isNotNull())
    changes = changes.select("Id", *LOG_ORDER, *WORKLOAD_VALUES)
    if not spark.catalog.tableExists(parts_table):
        create_ranges(spark.createDataFrame([], changes.schema), parts_table, "Id", keys_per_range)
    if not spark.catalog.tableExists(totals_table):
        empty = spark.createDataFrame([], f"job_number string, parts bigint, fdi_sum double, {RANGE} bigint")
        empty.write.partitionBy(RANGE).format("parquet").saveAsTable(totals_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = keep_newest_rows(batch, parts_table, list(LOG_ORDER))
        live = session.table(parts_table).where(F.col(RANGE).isin(touched) & (F.col("operation") != C.DELETE))
        valued = factored_diameter(live, pairs, bands, "OutsideDiameter", "PartMaterialThickness", "MaterialGroup")
        totals = valued.groupBy(RANGE, F.trim("JobNumber").alias("job_number")).agg(
            F.count_distinct("Id").alias("parts"), F.sum(F.col("factored_diameter_inch").cast("double")).alias("fdi_sum"))
        replace_ranges(totals, totals_table, touched)

    query = (changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_done(query)
    _refresh(spark, parts_table)
    _refresh(spark, totals_table)


def job_workload(spark: SparkSession, totals_table: str) -> DataFrame:
    """Current parts and factored-diameter total of each job that has a live part."""
    return spark.table(totals_table).groupBy("job_number").agg(F.sum("parts").alias("parts"), F.sum("fdi_sum").alias("fdi_sum"))
