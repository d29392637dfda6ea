"""Mixing to target shares against plain statements of its rules. All texts are made up."""

import math
import os
import re
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus import ODD, documents, prose

from cobalt.llm import mixing

THEMES = ("harbour", "orchard")


def themed(spark):
    """Every fourth text keeps coming back to a harbour, every fourth to an orchard; all of them say "however" once."""
    texts = [prose(k, 60) + " However. " + f"The {THEMES[k % 2]}, " * (6 if k % 4 < 2 else 0) for k in range(80)]
    return texts + ODD, documents(spark, texts + ODD)


def terms(text):
    return [w for w in re.split(r"[\W\d_]+", (text or "").lower()) if len(w) >= mixing.TOPIC_WORD_LENGTH]


def test_topic_words_equal_plain_counts(spark):
    texts, docs = themed(spark)
    uses, holding, score = Counter(), Counter(), {}
    for text in texts:
        uses.update(terms(text))
        holding.update(set(terms(text)))
    for word, n in holding.items():
        score[word] = n * (math.log2(len(texts) / n) + math.log2(1 - math.exp(-uses[word] / len(texts))))
    best = sorted((w for w in score if score[w] > 0), key=lambda w: (-round(score[w], 6), w))
    one_language = docs.withColumn("lang", F.lit("en"))
    assert mixing.topic_words(one_language, topics=5) == best[:5] and set(best[:2]) == set(THEMES)
    assert mixing.topic_words(docs.limit(0)) == []


def test_topics_by_name_or_by_column(spark):
    texts, docs = themed(spark)
    learned = {r.doc_id: r.mix for r in mixing.describe(docs, topics=THEMES).collect()}
    for k, text in enumerate(texts):
        assert learned[k].topic == (THEMES[k % 2] if k < 80 and k % 4 < 2 else "(none)") and learned[k].tokens == len(re.findall(r"[^ \t-\r]+", text or ""))
    own = mixing.describe(docs.withColumn("theme", F.when(F.col("doc_id") > 3, F.col("doc_id") % 3)), topic="theme")
    assert all(r.mix.topic == (str(r.doc_id % 3) if r.doc_id > 3 else "(none)") for r in own.collect())


def test_probabilities_keep_the_wanted_share(spark):
    cells = [("a", 900, 450.0), ("b", 100, 300.0), ("c", 500, 0.0), ("d", 0, 0.0)]
    rows = {r.source: r for r in mixing.probabilities(spark.createDataFrame(cells, "source string, tokens long, raked double"), 0.4).collect()}
    low, high = 0.0, 1e6  # the scale, by halving
    for _ in range(100):
        scale = (low + high) / 2
        kept = sum(min(1, scale * raked / tokens) * tokens for _, tokens, raked in cells if tokens)
        low, high = (scale, high) if kept < 0.4 * 1500 else (low, scale)
    for source, tokens, raked in cells[:3]:
        assert rows[source].probability == pytest.approx(min(1, scale * raked / tokens), rel=1e-3, abs=1e-9)
    assert rows["d"].probability == 0.4


def test_many_cells_are_raked_like_few(spark, monkeypatch):
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", 1 + (7 * i + 3 * j) % 11) for i in range(5) for j in range(4)], "source string, lang string, tokens long")
    targets = {"source": 0.5, "lang": {"l0": 0.4, "l1": 0.3, "l2": 0.2, "l3": 0.1}}
    for name, value in {"MAX_STEPS": 2, "STEPS_PER_TABLE": 2, "TOLERANCE": -1.0}.items():
        monkeypatch.setattr(mixing, name, value)
    results = []
    for bound in (20, 19):
        monkeypatch.setattr(mixing, "CELLS_PER_TASK", bound)
        with pytest.warns(UserWarning, match="misses its targets"):
            results.append({(r.source, r.lang): r.raked for r in mixing.rake(cells, targets).collect()})
    assert len(results[0]) == 20 and results[0] == pytest.approx(results[1])


def test_targets_that_cannot_be_met_are_reported(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STEPS", 2)
    cells = spark.createDataFrame([("a", "x", 50), ("b", "y", 50)], "source string, lang string, tokens long")
    with pytest.warns(UserWarning, match="misses its targets"):
        raked = mixing.rake(cells, {"source": {"a": 0.9, "b": 0.1}, "lang": {"x": 0.5, "y": 0.5}})
    assert [r.off_target for r in raked.collect()] == pytest.approx([0.8, 0.8])
    assert [r.off_target for r in mixing.rake(cells, {"source": 1.0, "lang": 1.0}).collect()] == pytest.approx([0.0, 0.0])
