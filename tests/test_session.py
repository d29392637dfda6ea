"""Session helpers: shared work folder, run folders and the size-checked broadcast."""

from __future__ import annotations

from cobalt.session import bounded_broadcast, estimated_row_bytes, join_path, run_dir, shared_dir


def test_shared_dir_is_the_configured_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_dirs_are_new_and_under_the_shared_dir(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/runs/job-")


def test_join_path_keeps_uris():
    assert join_path("s3a://bucket/base/", "runs", "/x") == "s3a://bucket/base/runs/x"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    facts = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = plan_of(facts.join(bounded_broadcast(small, max_rows=10), "k"))
        refused = plan_of(facts.join(bounded_broadcast(small, max_rows=3), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in refused


def test_row_width_estimate_grows_with_columns(spark):
    narrow = spark.range(1)
    wide = narrow.selectExpr("id", "CAST(id AS STRING) AS s", "CAST(id AS DOUBLE) AS d")
    assert estimated_row_bytes(wide) > estimated_row_bytes(narrow)
