"""General relational operators: period filters, grouped counts, ratios of sums and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobalt.functions.numeric import ratio_half_up, sum_exact
from cobalt.functions.time import ts_literal


def between_times(ts: Column, first: str, last: str, include_last: bool = True) -> Column:
    """``first <= ts <= last`` (or ``< last``), with both bounds read as UTC timestamps.

    A bare date as ``last`` means its midnight: ``'2023-02-07'`` keeps 00:00:00 on the 7th and drops
    00:00:01. The comparison is on the raw column, so it reaches the Parquet scan as a pushed filter.
    """
    lo, hi = ts_literal(first), ts_literal(last)
    return (ts >= lo) & ((ts <= hi) if include_last else (ts < hi))


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str = "count") -> DataFrame:
    """Rows per key; keys without rows have no row. Partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ratio_of_sums(
    df: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    names: tuple[str, str, str],
    scale: int = 2,
) -> DataFrame:
    """Per key: exact sums of two amounts (to the cent) and their ratio rounded half up.

    This is a ratio of sums, not a mean of ratios: a row with a NULL denominator still adds its
    numerator. The ratio is NULL when the denominator sums to 0 or NULL. Sums are reported as doubles.
    """
    num_name, den_name, ratio_name = names
    sums = df.groupBy(*keys).agg(
        sum_exact(numerator).alias("_num"),
        sum_exact(denominator).alias("_den"),
    )
    return sums.select(
        *keys,
        F.col("_num").cast("double").alias(num_name),
        F.col("_den").cast("double").alias(den_name),
        ratio_half_up(F.col("_num"), F.col("_den"), scale).alias(ratio_name),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows of a total order, optionally numbered 1 to ``k``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most ``k`` rows per
    partition, so no full sort or single-task gather of the input happens. ``order`` should end in
    the key columns so that ties resolve the same way on every run.
    """
    head = df.orderBy(*order).limit(k)
    if rank_name is None:
        return head
    # The window sees only the k rows left after the limit.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int | None = None,
) -> DataFrame:
    """Rows ranked 1 to ``k`` within each group by ``order`` (consecutive, unique ranks).

    With ``salt_buckets`` a first pass keeps the top ``k`` of each (group, salt) slice, so a group
    holding a large share of the rows is ranked by many tasks and the final ranking sees at most
    ``k * salt_buckets`` rows per group.
    """
    if salt_buckets:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
        salted = df.withColumn("_salt", salt)
        w_slice = Window.partitionBy(*groups, "_salt").orderBy(*order)
        df = salted.withColumn("_r", F.row_number().over(w_slice)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, floating values compared exactly.

    Spark's grouping treats ``-0.0`` and ``0.0`` as one value and returns ``0.0``; here the sign of
    a zero is an extra grouping key and each floating column is returned as stored, so rows that
    differ only in the sign of a zero stay apart and keep their values. NULL equals NULL. One
    aggregation with partial (map-side) de-duplication, so heavily repeated rows are collapsed
    before the shuffle.
    """
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df.dropDuplicates()
    keys = [F.col(c).alias(f"_key_{c}") if c in floats else F.col(c) for c in df.columns]
    zero_signs = [F.when(F.col(c) == 0, F.col(c).cast("string")).alias(f"_zero_{c}") for c in sorted(floats)]
    grouped = df.groupBy(*keys, *zero_signs).agg(*[F.any_value(c).alias(c) for c in sorted(floats)])
    return grouped.select(*df.columns)
