"""Run streaming queries into durable sinks and read their results back as tables.

Three sink styles match the three output modes:

* append: the file sink, which records committed files in its own log, so a restarted query never
  writes a micro-batch twice and readers never see a half-written one;
* update: ``foreachBatch`` stores each micro-batch's changed rows under its batch id (rewriting that
  batch id if the batch is replayed), and the current result is the latest row per key;
* complete: ``foreachBatch`` replaces the table with the whole result after every micro-batch;
* several tables from one append stream (``append_split``): each micro-batch is cached once and
  written to every table under its batch id.

Every query keeps its progress in a checkpoint folder, so it can be stopped and restarted without
losing or repeating input. Runs on finite input use the ``availableNow`` trigger and end when the
input is drained; live runs use a processing-time trigger and a bounded run time. Stateful
queries start with the session's shuffle partitions unless told otherwise.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cobalt.session import join_path, path_exists, run_dir

AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class StreamRun:
    """Folders of one streaming job: its result table and its checkpoint."""

    out: str
    checkpoint: str

    @staticmethod
    def new(spark: SparkSession, name: str) -> StreamRun:
        base = run_dir(spark, name)
        return StreamRun(join_path(base, "out"), join_path(base, "checkpoint"))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start streaming queries with ``partitions`` shuffle (and state-store) partitions.

    A stateful query fixes its partition count when it first starts and keeps it for the life of
    its checkpoint; the query copies the session's settings at start, so the caller's setting is
    restored right after. The default is the session's own setting.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    n = partitions or int(old)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, old)


def _finish(query: StreamingQuery, trigger: dict, timeout_s: float | None) -> None:
    """Wait for a finite run to drain its input, then stop the query.

    ``availableNow`` runs end by themselves. Under a live trigger the query is stopped once a trigger
    finds no new data, so everything present was read, whatever number of files and batches it took.
    """
    if trigger.get("availableNow") or trigger.get("once"):
        done = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if done is False:
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    else:
        query.processAllAvailable()
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let a live query run for a bounded time, then stop it."""
    query.awaitTermination(seconds)
    query.stop()


def append_to_files(
    stream: DataFrame,
    run: StreamRun,
    fmt: str = "parquet",
    trigger: dict = AVAILABLE_NOW,
    timeout_s: float | None = None,
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> None:
    """Append every new row of ``stream`` to files under ``run.out`` (append output mode)."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", run.checkpoint)
        .option("path", run.out)
        .trigger(**trigger)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(stream.sparkSession, partitions):
        query = writer.start()
    _finish(query, trigger, timeout_s)


def update_to_table(
    aggregate: DataFrame,
    run: StreamRun,
    trigger: dict = AVAILABLE_NOW,
    timeout_s: float | None = None,
    partitions: int | None = None,
) -> None:
    """Store the rows each micro-batch changes (update output mode), tagged with the batch id."""
    updates = join_path(run.out, "updates")

    def store(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(updates)
        )

    with state_partitions(aggregate.sparkSession, partitions):
        query = (
            aggregate.writeStream.outputMode("update")
            .option("checkpointLocation", run.checkpoint)
            .foreachBatch(store)
            .trigger(**trigger)
            .start()
        )
    _finish(query, trigger, timeout_s)


def append_split(
    stream: DataFrame,
    run: StreamRun,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    trigger: dict = AVAILABLE_NOW,
    timeout_s: float | None = None,
    partitions: int | None = None,
) -> None:
    """Append each micro-batch to several tables at once, ``run.out/<name>`` for each output.

    Every output is a function of the micro-batch (a filter and a projection, say). The batch is
    cached while its outputs are written, and each table is written under the batch id, so a
    replayed batch replaces its own rows instead of adding them again.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            for name, select in outputs.items():
                (
                    select(cached).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(join_path(run.out, name))
                )
        finally:
            cached.unpersist()

    with state_partitions(stream.sparkSession, partitions):
        query = (
            stream.writeStream.outputMode("append")
            .option("checkpointLocation", run.checkpoint)
            .foreachBatch(store)
            .trigger(**trigger)
            .start()
        )
    _finish(query, trigger, timeout_s)


def split_table(spark: SparkSession, run: StreamRun, name: str, schema: StructType) -> DataFrame:
    """One table written by ``append_split``, with the declared columns."""
    path = join_path(run.out, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(stored).parquet(path).select(*schema.fieldNames())


def latest_per_key(spark: SparkSession, run: StreamRun, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The current result of an update-mode run: for each key, its row from the latest batch.

    ``max_by`` is an ordinary aggregate, so the reduction is partial per partition and a key with
    many updates costs no more than one with few. A batch holds a key once, so all its columns come from one row;
    taking them one by one keeps fixed-width columns in a hash aggregate, where a struct would need a sort.
    """
    updates = join_path(run.out, "updates")
    columns = schema.fieldNames()
    values = [c for c in columns if c not in keys]
    if not path_exists(spark, updates):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(updates)
    return stored.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values]).select(*columns)


def complete_to_table(
    aggregate: DataFrame,
    run: StreamRun,
    trigger: dict = AVAILABLE_NOW,
    timeout_s: float | None = None,
    partitions: int | None = None,
) -> None:
    """Replace the table at ``run.out`` with the whole result after every micro-batch (complete mode)."""
    current = join_path(run.out, "current")

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(current)

    with state_partitions(aggregate.sparkSession, partitions):
        query = (
            aggregate.writeStream.outputMode("complete")
            .option("checkpointLocation", run.checkpoint)
            .foreachBatch(replace)
            .trigger(**trigger)
            .start()
        )
    _finish(query, trigger, timeout_s)


def complete_table(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    """The result table of a complete-mode run."""
    current = join_path(run.out, "current")
    if not path_exists(spark, current):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(current)


def to_console(
    stream: DataFrame,
    mode: str = "append",
    num_rows: int = 20,
    truncate: bool = False,
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print each micro-batch to standard output, untruncated by default, and return the running query."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", str(num_rows))
        .option("truncate", str(truncate).lower())
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
