"""Reading the corpus tables, keeping intermediate tables in the shared folder, and naming columns safely."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.session import join_path, remove_run_dir, run_dir
from cobalt.sources.tables import table_path

# Whether Spark deletes the shuffle files of a query as soon as it ends, rather than when its driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders of the tables stored since the innermost call of ``settled`` began.
_inner: ContextVar[list[str] | None] = ContextVar("inner", default=None)


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ``labels``) under ``folder``, with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of queries that end inside; the session's own setting comes back afterwards."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    This cuts the lineage and computes ``df`` once, however often the result is read. The files are on
    storage that every executor reaches, so a lost executor costs no recomputation of ``df``,
    and what was shuffled for it is deleted at once.
    """
    folder = run_dir(df.sparkSession, name)
    path = join_path(folder, "table")
    if _inner.get() is not None:
        _inner.get().append(folder)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored(build(), name)``, after which the tables that ``build`` stored on its way are deleted."""
    inner: list[str] = []
    outer = _inner.set(inner)
    try:
        df = build()
    finally:
        _inner.reset(outer)
    result = stored(df, name)
    for folder in inner:
        remove_run_dir(spark, folder)
    return result


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def col(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")
