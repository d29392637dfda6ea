"""Toxicity on held-out texts, where only some toxic ones are confirmed. The toxic words are invented."""

import os
import sys

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus import ODD, SCHEMA, documents, prose

from cobalt.llm import toxicity

VILE = ["Vilewort!", "grubscum", "(snotrag)"]


def made_up(spark, n=900):
    """One text in five is toxic."""
    texts = [prose(k, 80, 3000) + (f"\nyou {VILE[k % 3]} and {VILE[k // 5 % 3]}" if k % 5 == 0 else "") for k in range(n)]
    return documents(spark, texts)


def test_held_out_accuracy(spark):
    docs = made_up(spark)
    seen = docs.where("doc_id < 600")
    # A third of the toxic texts is confirmed; the others stand among the unlabelled ones.
    model = toxicity.train(seen.where("doc_id % 15 = 0"), seen, 0.2)
    held = toxicity.score(docs.where("doc_id >= 600"), model).toPandas()
    assert ((held.score >= 0.5) == (held.doc_id % 5 == 0)).mean() > 0.98


def test_risk_correction_beats_plain_negatives():
    # Position 0 marks toxic texts, most of which are unlabelled.
    toxic, others = [np.array([0])] * 40, [np.array([0, 6 + k % 7]) for k in range(300)] + [np.array([6 + k % 7]) for k in range(700)]
    corrected, uncorrected = toxicity.fit(toxic, others, 0.3), toxicity.fit(toxic, others, 0.001)
    assert corrected.scores([np.array([0])])[0] > 0.5 > uncorrected.scores([np.array([0])])[0]
    assert corrected.scores([np.array([7])])[0] < 0.2


def test_labels_of_held_out_documents_change_nothing(spark):
    docs, held_out = made_up(spark, 300), F.col("doc_id") % 4 == 3
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    wrong = labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    first, second = [toxicity.train_on_labels(docs, y, held_out) for y in (labels, wrong)]
    assert (first.weights == second.weights).all() and first.bias == second.bias


def test_odd_and_missing_texts(spark):
    docs = made_up(spark, 300)
    model = toxicity.train(docs.where("doc_id % 5 = 0"), docs, 0.2)
    odd = documents(spark, [*ODD, "grubscum " * 200_000]).withColumnRenamed("kept", "score")
    scored = toxicity.score(odd, model)
    rows = [r.score_ for r in scored.orderBy("doc_id").collect()]
    assert scored.columns == [*odd.columns, "score_"] and all(0 <= s <= 1 for s in rows)
    assert rows[0] == rows[1] == rows[2] < 0.5 < rows[-1] and rows[4] == rows[5]
    assert toxicity.train(docs.limit(0), docs, 0.2) is None
    assert toxicity.score(docs, None).where("score = 0").count() == 300
    assert toxicity.score(spark.createDataFrame([], SCHEMA), model).count() == 0
