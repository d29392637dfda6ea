"""Build small input tables for tests, written under the names the jobs read."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from cobalt.sources.schemas import SCHEMAS


def utc(text: str | None) -> datetime | None:
    if text is None:
        return None
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_table(spark, folder: str, name: str, rows: list[dict], table: str | None = None) -> None:
    """Write ``rows`` (dicts; missing columns are NULL) as ``folder/name.parquet`` with the schema of ``table``."""
    schema = SCHEMAS[table or name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def write_log_file(path: str, rows: list[tuple[int, str]]) -> None:
    """Write ``(epoch_seconds, line)`` rows as one Parquet file of received log lines."""
    table = pa.table(
        {
            "value": pa.array([line for _, line in rows], pa.string()),
            "timestamp": pa.array([s * 1_000_000 for s, _ in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, path)
