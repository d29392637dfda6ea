"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Confirmed examples are few, and whatever nobody has reported may be toxic too. So the model learns from positive and
unlabelled texts: unlabelled ones count as harmless, and the risk that the toxic share among them adds is taken off again
by means of the class prior. What is left of that risk can't truly be negative. Where it becomes so the model has begun to
learn single texts by heart, and the step goes the other way.

The classifier is logistic, on the distinct words of a text, hashed to ``BUCKETS`` weights. Words must stand out among the
toxic examples, in at least ``LEAST_TEXTS`` of them, to get a weight.

At most ``MAX_TOXIC`` examples and ``MAX_UNLABELLED`` other texts train it, drawn by a hash of their ids; every text is then
scored whole. Defined results: NULL, empty and blank texts have no words and get the score of a text without any sign; without a
toxic example all scores are 0; repeated rows get repeated scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.llm.tables import col, free_name, read_corpus
from cobalt.llm.words import words

BUCKETS = 1 << 20
MAX_TOXIC, MAX_UNLABELLED = 5_000, 10_000
LEAST_TEXTS = 3
# Standard errors by which a word must be more frequent among toxic examples.
LEAST_SIGNIFICANCE = 4.0
STEPS, STEP, SHRINK = 300, 0.5, 1e-4
# One document in this many is held out of training.
FOLDS = 5


def signs(text: Column) -> Column:
    """Distinct hashed words of a text, without case and punctuation, as positions below ``BUCKETS``."""
    bare = lambda w: F.regexp_replace(F.lower(w), r"[^\p{L}\p{N}]+", "")
    return F.array_distinct(F.transform(words(text), lambda w: F.pmod(F.xxhash64(bare(w)), F.lit(BUCKETS)).cast("int")))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, positions: list[np.ndarray]) -> np.ndarray:
        """Probability that each text, given by its positions, is toxic."""
        return _chance(_sums(self.weights, positions) + self.bias)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sums(weights: np.ndarray, positions: list[np.ndarray]) -> np.ndarray:
    sizes = np.array([len(p) for p in positions], "int64")
    rows = np.repeat(np.arange(len(positions)), sizes)
    return np.bincount(rows, weights[np.concatenate([*positions, np.zeros(0, "int64")]).astype("int64")], len(positions))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Minimise the non-negative risk for texts given by their positions; ``prior`` is the toxic share of unlabelled texts."""
    count = lambda texts: np.bincount(np.concatenate([*texts, np.zeros(0, "int64")]).astype("int64"), minlength=BUCKETS)
    often, usual = count(toxic), count(unlabelled)
    share = (often + usual) / max(1, len(toxic) + len(unlabelled))
    excess = often / len(toxic) - usual / max(1, len(unlabelled))
    telling = (often >= LEAST_TEXTS) & (excess >= LEAST_SIGNIFICANCE * np.sqrt(share * (1 - share) / len(toxic)))
    # Columns of weights in use; the last stands for the bias, which every text has.
    number = np.where(telling, np.cumsum(telling) - 1, -1)
    n = int(telling.sum())
    prepared = []
    for texts in (toxic, unlabelled):
        own = [np.append(number[p][number[p] >= 0], n) for p in texts]
        prepared.append((np.repeat(np.arange(len(own)), [len(p) for p in own]), np.concatenate([*own, np.zeros(0, "int64")]).astype("int64"), max(1, len(own))))
    w, seen = np.zeros(n + 1), np.full(n + 1, 1e-6)
    w[n] = np.log(prior / (1 - prior))
    for _ in range(STEPS):
        chances = [_chance(np.bincount(rows, w[at], size)) for rows, at, size in prepared]
        mean = lambda k, values: np.bincount(prepared[k][1], values[prepared[k][0]], n + 1) / prepared[k][2]
        # Risk of calling harmless texts toxic: that of unlabelled ones without their toxic share.
        harmless = -np.log1p(-np.minimum(chances[1], 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(chances[0], 1 - 1e-12)).mean()
        slope = mean(1, chances[1]) - prior * mean(0, chances[0])
        slope = prior * mean(0, chances[0] - 1) + slope if harmless >= 0 else -slope
        slope[:n] += SHRINK * w[:n]
        seen += slope**2
        w -= STEP * slope / np.sqrt(seen)
    weights = np.zeros(BUCKETS, "float32")
    weights[telling] = w[:n]
    return ToxicityModel(weights, float(w[n]))


def train(toxic: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> ToxicityModel | None:
    """Fit on the texts of two bounded tables; None without a toxic text."""
    drawn = [[np.asarray(r, "int64") for r in rows.select(signs(col(text)).alias("x")).toPandas()["x"]] for rows in (toxic, unlabelled)]
    return fit(*drawn, min(max(prior, 1e-3), 0.5)) if drawn[0] else None


def score(docs: DataFrame, model: ToxicityModel | None, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic."""
    name = free_name(docs, into)
    if model is None:
        return docs.withColumn(name, F.lit(0.0))

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield pd.Series(model.scores(list(found)), dtype="float64")

    return docs.withColumn(name, run(signs(col(text))))


def train_on_labels(docs: DataFrame, labels: DataFrame, held_out: Column) -> ToxicityModel | None:
    """Fit on documents (doc_id, text) of which ``labels`` (doc_id, toxic) marks some; ``held_out`` ones give neither text nor label.

    The prior is the toxic share among labelled documents.
    """
    known = labels.where(~held_out & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    first = lambda ids, n: F.broadcast(ids.select(F.col("doc_id").alias("__id")).orderBy(F.xxhash64("__id"), "__id").limit(n))
    toxic, others = first(known.where("toxic = 1"), MAX_TOXIC), first(docs.where(~held_out), MAX_UNLABELLED)
    return train(*[docs.join(ids, F.col("doc_id") == F.col("__id"), "left_semi") for ids in (toxic, others)], prior or 0.0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    One document in ``FOLDS``, by the checksum of its id, is held out of training, so that results can be judged on them.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_corpus(spark, folder, "labels").select("doc_id", "toxic"), held_out)
    scored = score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
