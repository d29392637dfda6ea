"""Tables kept in the shared folder."""

import os

from cobalt.llm.tables import settled, stored


def test_inner_tables_go_once_the_result_is_stored(spark):
    inner = []

    def build():
        inner.append(stored(spark.range(5), "inner"))
        return inner[0].where("id > 2")

    before = stored(spark.range(2), "before")
    result = settled(spark, build, "result")
    assert sorted(r.id for r in result.collect()) == [3, 4] and before.count() == 2
    place = lambda df: df.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(place(result)) and not os.path.exists(place(inner[0]))
