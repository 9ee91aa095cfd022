"""Structured Streaming jobs over works files as they land.

New gzipped JSON Lines files appear in the update folders of a works source
(``<source>/<updated_date=...>/<file>.gz``). Each job reads them with Spark's
text source, oldest file first, parses each line like the batch jobs with the
fixed works schema (no inference per batch) and keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off.

Every sink is idempotent by batch id: a batch replayed after a failure
replaces exactly what its first attempt wrote, so no record is lost or
written twice.

- ``convert_works_stream`` appends each batch to a year-partitioned table
  and keeps per-batch record and malformed counts.
- ``updates_per_day_stream`` counts well-formed records per calendar day of
  their update time; no watermark, so a file landing days late still counts.
- ``citation_milestones_stream`` reports each work once when an update first
  shows it above a citation milestone.
- ``latest_work_state_stream`` keeps the newest version of every work id in
  the state store and writes the changed ids of each batch to a table keyed by
  id, of which readers see the latest row of each id.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scholarlake.functions.columns import newest_version_key, updated_ts
from scholarlake.functions.lines import record_texts, typed_records
from scholarlake.model import CORRUPT_COLUMN, YEAR, works_core_schema
from scholarlake.plans.lines import clean_works_records
from scholarlake.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Partition column holding the id of the stream batch that wrote a row.
BATCH_COLUMN = "ingest_batch"

STATE_COLUMNS = ("id", "title", "publication_year", "cited_by_count", "updated_date")

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keeps keys on local disk with a bounded cache, for state as large as one row
# per work; Spark's default store holds every key in executor memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamRun:
    """How a stream is driven: until the files present now are done, or continuously.

    A batch takes files up to ``max_bytes_per_trigger``, so that many small files
    do not make many batches, each of which visits the whole state. With
    ``max_files_per_trigger`` it takes so many files instead, whatever their size.
    """

    available_now: bool = True
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int = 256 << 20
    processing_time: str = "10 seconds"


def read_lines_stream(spark: SparkSession, source_path: str, run: StreamRun = StreamRun(), *,
                      max_file_age: str = "36500d") -> DataFrame:
    """The text lines of newly landed works files, as (line, arrived_at).

    ``arrived_at`` is when the line's file was written where it lies.
    Files are taken oldest first, as many per batch as ``run`` says.
    A file stamped up to ``max_file_age`` before the newest one seen is still
    read (Spark's default of a week would skip folders that land late); the
    source remembers that long a window of file names.
    """
    limit = (("maxFilesPerTrigger", str(run.max_files_per_trigger)) if run.max_files_per_trigger
             else ("maxBytesPerTrigger", str(run.max_bytes_per_trigger)))
    return (
        spark.readStream.format("text")
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
        .load(f"{source_path.rstrip('/')}/*/*.gz")
        .select(F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"))
    )


def _start(writer, run: StreamRun) -> StreamingQuery:
    if run.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=run.processing_time)
    return writer.start()


def _start_with_store(spark: SparkSession, writer, run: StreamRun, state_store: str) -> StreamingQuery:
    before = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, state_store)
    try:
        return _start(writer, run)  # the query takes a copy of the settings
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)


# --- conversion --------------------------------------------------------------------------

def convert_works_stream(spark: SparkSession, source_path: str, table_path: str,
                         checkpoint_path: str, *, schema: T.StructType | None = None,
                         run: StreamRun = StreamRun()) -> StreamingQuery:
    """Convert landed works files into ``table_path``, partitioned by year then batch.

    Each batch overwrites its own ``ingest_batch`` partitions (dynamic
    overwrite), so a replay after a failure replaces its first attempt.
    The batch's record and malformed counts go to ``<table>/_counts`` the
    same way; ``stream_counts`` sums them into running totals.
    """
    ensure_checkpoint_dir(spark)
    table_path = table_path.rstrip("/")
    lines = read_lines_stream(spark, source_path, run)
    records = typed_records(record_texts(lines), schema if schema is not None else works_core_schema())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = batch.agg(F.count(F.lit(1)).alias("records"),
                           F.count(CORRUPT_COLUMN).alias("corrupt_records")).first()
        (
            batch.drop(CORRUPT_COLUMN).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .hint("rebalance", YEAR)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy(YEAR, BATCH_COLUMN).parquet(table_path)
        )
        (
            batch.sparkSession.createDataFrame(
                [(batch_id, counts["records"], counts["corrupt_records"])],
                f"{BATCH_COLUMN} bigint, records bigint, corrupt_records bigint")
            .coalesce(1).write.mode("overwrite").parquet(f"{table_path}/_counts/{batch_id}")
        )
        batch.unpersist()
        log.info("works stream batch %d: %d records, %d malformed", batch_id,
                 counts["records"], counts["corrupt_records"])

    writer = (
        records.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"convert_works_{abs(hash(table_path)) % 10**8}")
    )
    return _start(writer, run)


def stream_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Running totals over all committed batches: (records, corrupt_records)."""
    per_batch = spark.read.parquet(f"{table_path.rstrip('/')}/_counts/*")
    return per_batch.agg(
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("corrupt_records"), F.lit(0)).cast("bigint").alias("corrupt_records"))


def read_streamed_works(spark: SparkSession, table_path: str) -> DataFrame:
    """The converted table without the batch column: one row per record."""
    return spark.read.parquet(table_path).drop(BATCH_COLUMN)


# --- records per day ---------------------------------------------------------------------

def updates_per_day_stream(spark: SparkSession, source_path: str, result_path: str,
                           checkpoint_path: str, *, run: StreamRun = StreamRun()
                           ) -> StreamingQuery:
    """Keep (day, records) in ``result_path`` up to date as files land.

    The count per day lives in the state store with no watermark, so a late
    file still adds to its days. The result has one row per calendar day, a
    small table, so each batch rewrites it whole from the complete state,
    which is also what makes a replayed batch harmless.
    """
    ensure_checkpoint_dir(spark)
    records = clean_works_records(read_lines_stream(spark, source_path, run))
    per_day = (
        records
        .select(F.to_date(updated_ts()).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day").agg(F.count(F.lit(1)).alias("records"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(result_path)

    writer = (
        per_day.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start(writer, run)


# --- newest version per work -------------------------------------------------------------

def latest_work_state_stream(spark: SparkSession, source_path: str, table_path: str,
                             checkpoint_path: str, *, run: StreamRun = StreamRun(),
                             state_store: str = ROCKSDB_STATE) -> StreamingQuery:
    """Keep the newest version of every work id in ``table_path`` as files land.

    The state store holds, per id, the greatest (version key, record) seen;
    ``update`` mode emits only ids whose newest version changed in a batch.
    Those rows alone are written, to a folder of the batch, which a replay
    replaces whole. Rows of earlier batches are never touched, so a failed
    write loses nothing. ``read_latest_state`` gives the table without its
    replaced rows; write its result elsewhere to keep a compact copy.

    ``state_store`` is the class that holds the state, recorded in the
    checkpoint; the session's own setting stays as it is.
    """
    ensure_checkpoint_dir(spark)
    table_path = table_path.rstrip("/")
    records = clean_works_records(read_lines_stream(spark, source_path, run))
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "id"])
    newest = (
        records
        .groupBy("id")
        .agg(F.max(F.struct(newest_version_key().alias("k"), payload.alias("v"))).alias("best"))
        .select("id", *[F.col("best.v")[c].alias(c) for c in STATE_COLUMNS if c != "id"])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")

    writer = (
        newest.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start_with_store(spark, writer, run, state_store)


def read_latest_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest known version of every work id: its row from the latest batch that has one."""
    rest = [c for c in STATE_COLUMNS if c != "id"]
    return (
        spark.read.parquet(table_path).groupBy("id")
        .agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("last")).select("id", "last.*")
    )


# --- citation milestones -----------------------------------------------------------------

MILESTONES = (10, 100, 1000, 10000)


def citation_milestones_stream(spark: SparkSession, works: DataFrame, source_path: str, result_path: str,
                               checkpoint_path: str, *, milestones: tuple[int, ...] = MILESTONES,
                               run: StreamRun = StreamRun(), state_store: str = ROCKSDB_STATE) -> StreamingQuery:
    """Report (work_id, milestone, passed_at) in the batch that first passes a milestone.

    A work passes a milestone when its count in ``works`` is not above it and an
    update's is. The state store remembers each milestone reported, so later
    updates report nothing again, and lower counts take nothing back. Only
    updates that pass something reach the state. ``passed_at`` is when the first
    such file of the batch arrived. Each batch writes a folder of its own, which
    a replay after a stop replaces whole; read ``result_path`` with
    ``read_milestones``.
    """
    ensure_checkpoint_dir(spark)
    known = works.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("work_id")).agg(
        F.coalesce(F.max("cited_by_count"), F.lit(0).cast("long")).alias("old"))
    marks = F.array(*[F.lit(m).cast("long") for m in milestones])
    passed = (
        clean_works_records(read_lines_stream(spark, source_path, run))
        .where(F.col("cited_by_count") > min(milestones))
        .select(F.col("id").alias("work_id"), "cited_by_count", "arrived_at").join(known, "work_id", "left")
        .select("work_id", "arrived_at", F.explode(F.filter(
            marks, lambda m: (F.coalesce("old", F.lit(0)) <= m) & (m < F.col("cited_by_count")))).alias("milestone")))

    def first_time(key, updates, state):
        earliest = min(frame["arrived_at"].min() for frame in updates)
        if not state.exists:
            state.update((True,))
            yield pd.DataFrame({"work_id": [key[0]], "milestone": [key[1]], "passed_at": [earliest]})

    reports = passed.groupBy("work_id", "milestone").applyInPandasWithState(
        first_time, "work_id string, milestone long, passed_at timestamp", "reported boolean", "append", "NoTimeout")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    writer = (
        reports.writeStream.outputMode("append").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start_with_store(spark, writer, run, state_store)


def read_milestones(spark: SparkSession, result_path: str) -> DataFrame:
    """(work_id, milestone, passed_at) reported so far."""
    return spark.read.parquet(result_path).select(
        "work_id", "milestone", F.col("passed_at").cast("timestamp_ntz").alias("passed_at"))
