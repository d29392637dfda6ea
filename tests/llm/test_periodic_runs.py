"""Periodic runs against a search over all periods."""

import hashlib
import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
from corpus import ODD, SCHEMA, documents, prose

from cobalt.llm import periodic_runs


def plain_runs(words, min_length, min_repeats):
    """Longest stretches for every period, the smallest period of each only."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(min_length, min_repeats * period):
                found.setdefault((i, length), period)
            i = max(end, i + 1)
    return sorted((*place, period) for place, period in found.items())


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (6, 3), (2, 2)])
def test_runs_equal_search_over_all_periods(min_length, min_repeats):
    draw = random.Random(min_length)
    for _ in range(1500):
        letters = [draw.choice("abcde"[:draw.choice([1, 2, 3, 5])]) for _ in range(draw.randrange(40))]
        if letters:
            letters += letters[-draw.randrange(1, 9):] * draw.randrange(2, 8) + [draw.choice("ab") for _ in range(9)]
        assert periodic_runs.text_runs(" ".join(letters), min_length, min_repeats)[0] == plain_runs(letters, min_length, min_repeats)


def test_digests_of_all_texts(spark):
    words = prose(1, 90).split()
    texts = [*ODD, prose(2, 500), " ".join(words[:10] * 4 + words + words[50:60] * 3 + ["end"]), "a b " * 30 + "x " * 60, "ü b " * 24]
    rows = {r.doc_id: r for r in periodic_runs.run_digests(documents(spark, texts)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        found = plain_runs(own, 24, 3)
        dropped = {k for start, length, period in found for k in range(start + period, start + length)}
        best = min(found, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        r = rows[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(found), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if found else None)
        assert r.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in found))
        assert r.collapsed_sha256 == sha(" ".join(w.decode() for k, w in enumerate(own) if k not in dropped))
    assert sum(r.n_runs for r in rows.values()) >= 5


def test_columns_stay_and_long_texts_finish(spark):
    docs = documents(spark, ["la " * 300_000, prose(3, 30_000) + " " + prose(4, 2_000) * 3])
    docs = docs.withColumnRenamed("kept", "runs")
    found = periodic_runs.find_runs(docs)
    assert found.columns == [*docs.columns, "runs_", "collapsed"]
    assert [[tuple(x) for x in r.runs_] for r in found.orderBy("doc_id").collect()][0] == [(0, 300_000, 1)]
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
