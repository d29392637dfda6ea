"""Settings for reading and writing an S3-compatible object store through the ``s3a://`` file system.

The connector jar (hadoop-aws) must be on the classpath; these helpers only build the options.
Credentials come from the caller, typically from the deployment's secret store or environment.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def s3a_options(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    tls: bool = True,
) -> dict[str, str]:
    """Hadoop settings for an S3-compatible endpoint such as ``http://host:port``.

    Path-style access suits self-hosted stores; TLS is on unless the endpoint is a plain-HTTP one.
    """
    opts = {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": str(path_style).lower(),
        "fs.s3a.connection.ssl.enabled": str(tls).lower(),
    }
    if access_key is not None:
        opts["fs.s3a.access.key"] = access_key
    if secret_key is not None:
        opts["fs.s3a.secret.key"] = secret_key
    return opts


def session_settings(options: dict[str, str]) -> dict[str, str]:
    """The same settings as Spark session properties (``spark.hadoop.`` prefix) for a session builder."""
    return {f"spark.hadoop.{key}": value for key, value in options.items()}


def apply_to_session(spark: SparkSession, options: dict[str, str]) -> None:
    """Apply the settings to a running session's Hadoop configuration."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in options.items():
        conf.set(key, value)


def bucket_path(bucket: str, *parts: str) -> str:
    """``s3a://bucket/part/part`` for use with any reader or writer."""
    return "s3a://" + "/".join([bucket.strip("/"), *[p.strip("/") for p in parts if p]])
