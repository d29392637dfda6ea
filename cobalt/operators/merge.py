"""Keyed merge (upsert) into a partitioned Parquet table.

Each row's partition is computed from the row itself: by default a hash bucket of the key, or any
expression that never changes for a given key, such as a range of block heights. A merge rewrites
only the partitions that incoming rows go to or in which their keys already stand: existing rows of those
partitions whose key is not incoming are kept, incoming rows are added, and the partitions are replaced with
a dynamic partition overwrite. Merging the same rows again leaves the table unchanged.

A partition expression that follows arrival order (a height or date range) means a new export
touches only its recent partitions; a hash bucket spreads every export over all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobalt.session import path_exists, shared_dir

PARTITION_COLUMN = "merge_partition"
# Existing rows that are checked for having been partitioned by the same rule.
_RULE_SAMPLE = 1000


def hash_bucket(key: str, buckets: int = 64) -> Column:
    """Partition by ``buckets`` hash buckets of the key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def range_bucket(column: str, width: int) -> Column:
    """Partition by ranges of ``width`` values of a column that never changes for a key."""
    return F.floor(F.col(column) / F.lit(width))


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The rows of a keyed table with its partition column, or None when no table exists at ``path``."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(PARTITION_COLUMN, T.LongType())]))
    return reader.parquet(path)


def merge_into(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    key: str,
    partition: Column | None = None,
    rows_are_copies: bool = False,
) -> None:
    """Insert unseen keys and replace rows of known keys in the table at ``path``.

    ``partition`` (default: 64 hash buckets of the key) fixes the table's layout when it is first
    written and must be kept for later merges; size it so a partition holds a few hundred megabytes
    at the table's expected size.

    Incoming rows are reduced to one row per key first; any one row represents its key. When rows
    sharing a key are known to be whole copies (``rows_are_copies``), a whole-row distinct does this
    with a hash aggregate instead of a sort-based one; either way copies collapse map-side, so a key
    with a huge number of copies never reaches one task whole. The merged partitions are
    checkpointed to the shared work folder before the overwrite, because the write replaces the very
    files the merge reads. Rows are then rebalanced by partition, so each partition is written by
    few tasks and AQE splits a partition that holds much more than the others.
    """
    shared_dir(spark)
    part = hash_bucket(key) if partition is None else partition
    unique = incoming.distinct() if rows_are_copies else incoming.dropDuplicates([key])
    rows = unique.withColumn(PARTITION_COLUMN, part.cast("bigint"))
    current = read_keyed_table(spark, path, T.StructType(incoming.schema.fields))
    mode = "dynamic"
    if current is None:
        merged = rows
    else:
        if not current.limit(_RULE_SAMPLE).where(~part.cast("bigint").eqNullSafe(F.col(PARTITION_COLUMN))).isEmpty():
            raise ValueError(f"{path} is partitioned by another rule; merge with the one it was written with")
        rows = rows.checkpoint(eager=True)
        keys = rows.select(key)
        # A key may stand in another partition than its new row goes to.
        held = current.join(keys, key, "left_semi").select(PARTITION_COLUMN)
        touched = held.union(rows.select(PARTITION_COLUMN)).distinct().checkpoint(eager=True)
        kept = current.join(touched, PARTITION_COLUMN, "left_semi").join(keys, key, "left_anti")
        merged = kept.unionByName(rows).checkpoint(eager=True)
        # A dynamic overwrite leaves a partition without new rows as it was. Where moved keys emptied one, the
        # whole table is written anew.
        if not touched.join(merged, PARTITION_COLUMN, "left_anti").isEmpty():
            merged = current.join(keys, key, "left_anti").unionByName(rows).checkpoint(eager=True)
            mode = "static"
    (
        merged.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def keyed_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows with the declared columns, partition column dropped."""
    df = read_keyed_table(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])
