"""The command-line runner lists the analyses and runs one into a new Parquet folder."""

from __future__ import annotations

import os

from cobalt.__main__ import available_jobs, main


def test_lists_every_analysis():
    jobs = available_jobs()
    assert "trips.route_tips" in jobs and "graph.pagerank" in jobs and "streams.stream_host_bytes" in jobs
    assert "streams.lines" not in jobs


def test_runs_a_job_to_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "result")
    main(["ledger.top_miners", sf_small, "--output", out])
    assert spark.read.parquet(out).count() == 10
