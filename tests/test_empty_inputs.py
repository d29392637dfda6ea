"""Every analysis runs on empty input tables and returns rows of its usual schema."""

from __future__ import annotations

import pytest

from cobalt.__main__ import available_jobs
from cobalt.plans import graph, ledger, streams, trips
from tables import write_table

MODULES = {"trips": trips, "ledger": ledger, "graph": graph, "streams": streams}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("taxi_zones", "yellow_trips", "green_trips", "eth_blocks", "eth_transactions", "log_lines"):
        write_table(spark, folder, name, [])
    return folder


@pytest.mark.parametrize("job", available_jobs())
def test_runs_on_empty_tables(spark, empty, job):
    module, name = job.split(".")
    rows = getattr(MODULES[module], name)(spark, empty).collect()
    single_row = {"trips.trip_count", "ledger.join_count", "graph.edge_count", "graph.same_area_count"}
    if job in single_row:
        assert len(rows) == 1 and rows[0][0] == 0
    elif job == "trips.validation_report":
        assert sorted(r.row_count for r in rows) == [0, 0, 0, 0]
    elif job == "ledger.schema":
        assert len(rows) == 21
    else:
        assert rows == []
