"""Property tests: column helpers agree with plain-Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cobalt.functions.numeric import int32_lenient, ratio_half_up
from cobalt.functions.text import split_keep_empty
from cobalt.operators.logs import parse_fields

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_ratio(n: int, d: int) -> float | None:
    if d == 0:
        return None
    return float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=40))
def test_ratio_half_up_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string").select(
        F.col("n").cast("decimal(18,2)").alias("n"), F.col("d").cast("decimal(18,2)").alias("d")
    )
    got = [r.r for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [expected_ratio(n, d) for n, d in pairs]


def expected_int32(text: str) -> int | None:
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text)
    if not match:
        return None
    value = int(match.group(1))
    return value if -(2**31) <= value <= 2**31 - 1 else None


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789+-.e ", max_size=12), min_size=1, max_size=40))
def test_lenient_int32_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(int32_lenient(F.col("t")).alias("v")).collect()]
    assert got == [expected_int32(t) for t in texts]


@SETTINGS
@given(st.lists(st.text(alphabet="ab, ", max_size=15), min_size=1, max_size=30))
def test_split_and_fields_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "log_entry string")
    pieces = [list(r.p) for r in df.select(split_keep_empty(F.col("log_entry"), " ").alias("p")).collect()]
    assert pieces == [v.split(" ") for v in values]
    rows = parse_fields(df).collect()
    for v, r in zip(values, rows):
        parts = v.split(",")
        want = [parts[i] if i < len(parts) else None for i in range(7)]
        assert [r.idx, r.hostname, r.time, r.method, r.url, r.responsecode, r.bytes] == want
