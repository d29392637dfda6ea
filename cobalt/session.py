"""Session-level helpers: UTC day boundaries, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Every calendar field (day, month, hour) in this library is a UTC field.
SESSION_TIME_ZONE = "UTC"

# A lookup side is broadcast only when its estimated size is at most this many bytes. Larger sides
# fall back to a shuffle join chosen by the planner (sort-merge, with AQE splitting skewed keys).
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated in-memory bytes of one value, by type name; strings and other variable-width values use
# the fallback.
_VALUE_BYTES = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "float": 4, "date": 4, "long": 8, "double": 8,
                "timestamp": 8, "timestamp_ntz": 8}
_VARIABLE_VALUE_BYTES = 48


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so day and month boundaries do not depend on the machine."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder, the one named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and intermediate tables live there, because every executor
    can read it after another executor is lost. When the setting is missing and Spark runs in local
    mode (tests, a laptop), a fresh folder is made and registered; on a cluster a missing setting is
    an error, since a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="cobalt-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and URIs (``hdfs://``, ``s3a://``) alike."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared work folder for one run of the named job."""
    return join_path(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path as a Hadoop path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that serves it."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches the path pattern."""
    fs, hadoop_path = _file_system(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (and its parents) on the file system that serves it."""
    fs, hadoop_path = _file_system(spark, path)
    fs.mkdirs(hadoop_path)


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`run_dir` named and the same run filled."""
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough in-memory width of one row of ``df``, from its column types (16 bytes of overhead)."""
    return 16 + sum(_VALUE_BYTES.get(f.dataType.typeName(), _VARIABLE_VALUE_BYTES) for f in df.schema.fields)


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small enough to copy to every executor.

    The bound is ``max_rows`` rows, or by default as many rows as fit ``max_bytes`` at the estimated
    row width; texts count with their real length. The check reads at most one row more than the bound, so
    it stays cheap on a large input. Beyond the bound the DataFrame is returned unmarked and the planner shuffles both sides on
    the join keys.
    """
    limit = max_rows if max_rows is not None else max(1, max_bytes // estimated_row_bytes(df))
    texts = [F.coalesce(F.octet_length(df[f.name]), F.lit(0)) for f in df.schema.fields if f.dataType.typeName() == "string"]
    size = df.select(sum(texts, F.lit(0)).cast("bigint").alias("b")).limit(limit + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("b"), F.lit(0)).alias("b")).first()
    return F.broadcast(df) if size["n"] <= limit and size["b"] <= max_bytes else df
