"""Quality grades of texts by ordinal regression on hashed words.

Raters give grades in order, so one weighted sum of a text's words is compared with ordered thresholds: the
probability of a grade up to ``k`` is the logistic function of threshold ``k`` less the sum. All grades share the
weights. Each text gets its expected grade and the probability of reaching a wanted grade. It is kept if that
probability is above the one that ``KEEP_SHARE`` of such texts reach among rated texts held back from the fit.

Weights only ever lower a grade. Good words say little, as every long text has many; a few bad ones say much.

The model is fitted on a bounded sample of rated texts, ``MAX_RATED`` of them, drawn by a hash of their id and
text; every text is then graded whole. Features are the distinct words of a text and their shapes (letters and
digits replaced by their class), hashed to ``BUCKETS`` weights.

Defined results: NULL and empty texts have no features and get the grade that the thresholds alone imply; NULL
ratings are left out of the fit; without any rating every result is NULL; repeated rows stay repeated.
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

BUCKETS = 1 << 18
MAX_RATED = 10_000
EPOCHS = 40
BATCH = 128
STEP, THRESHOLD_STEP = 0.5, 1.0
SHRINK = 1e-4
KEEP_SHARE = 0.99
# One rated text in this many is held back to set what is kept.
HELD_BACK = 4
# Only features of poor texts get a weight: the texts with one must lie below the mean grade by this many standard
# errors. Others would merely identify single texts.
LEAST_SIGNIFICANCE = 3.0



def features(text: Column) -> Column:
    """Distinct hashed words and word shapes of a text, as positions below ``BUCKETS``."""
    shape = lambda w: F.concat(F.lit("\t"), F.regexp_replace(F.regexp_replace(F.regexp_replace(
        w, r"\p{Lu}{2,}", "X"), r"\p{L}+", "x"), "[0-9]+", "0"))
    hashed = lambda w: F.pmod(F.hash(w), F.lit(BUCKETS))
    return F.array_distinct(F.flatten(F.transform(words(text), lambda w: F.array(hashed(F.lower(w)), hashed(shape(w))))))


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    # For each grade above 0, the least probability of reaching it with which a text is kept.
    cuts: np.ndarray | None = None

    def scores(self, positions: list[np.ndarray]) -> np.ndarray:
        at = np.concatenate([*positions, np.zeros(0, "int64")]).astype("int64")
        return _sums(self.weights[at], np.array([len(p) for p in positions], "int64"))

    def at_most(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of a grade up to 0, 1, ... below the highest."""
        return 1 / (1 + np.exp(-np.clip(self.thresholds[None, :] - score[:, None], -30, 30)))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``; 0 for empty ones."""
    ends = np.cumsum(sizes)
    running = np.concatenate([[0.0], np.cumsum(values, dtype="float64")])
    return running[ends] - running[ends - sizes]


def fit(positions: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Fit the model by gradient steps whose size adapts to each weight."""
    sizes, every = np.array([len(p) for p in positions]), np.concatenate(positions).astype("int64")
    uses = np.bincount(every, minlength=BUCKETS)
    excess = np.bincount(every, np.repeat(grades - grades.mean(), sizes), BUCKETS)
    telling = -excess >= LEAST_SIGNIFICANCE * np.sqrt(np.maximum(uses, 5) * max(grades.var(), 1e-6))
    positions = [p[telling[p]] for p in positions]
    model = OrdinalModel(np.zeros(BUCKETS, "float32"), np.linspace(1.0 - n_grades, -1.0, n_grades - 1))
    seen, seen_thresholds, order = np.full(BUCKETS, 1e-3, "float32"), np.full(n_grades - 1, 1e-3), np.random.default_rng(7)
    for _ in range(EPOCHS):
        for batch in np.array_split(order.permutation(len(grades)), max(1, len(grades) // BATCH)):
            own = [positions[i] for i in batch]
            sizes, at = np.array([len(p) for p in own]), np.concatenate(own).astype("int64")
            below = model.at_most(_sums(model.weights[at], sizes))
            edges = np.hstack([np.zeros((len(batch), 1)), below, np.ones((len(batch), 1))])
            rows, y = np.arange(len(batch)), grades[batch]
            low, high = edges[rows, y], edges[rows, y + 1]
            chance = np.maximum(high - low, 1e-9)
            slope = np.bincount(at, np.repeat(low + high - 1, sizes), BUCKETS) / len(batch) - SHRINK * model.weights
            seen += slope**2
            model.weights = np.minimum(model.weights + STEP * slope / np.sqrt(seen), 0).astype("float32")
            lift = np.array([(np.where(y == k, high * (1 - high), 0) - np.where(y == k + 1, low * (1 - low), 0)) / chance
                             for k in range(n_grades - 1)]).mean(axis=1)
            seen_thresholds += lift**2
            model.thresholds = np.maximum.accumulate(model.thresholds + THRESHOLD_STEP * lift / np.sqrt(seen_thresholds))
    return model


def train(rated: DataFrame, grade: str = "grade", text: str = "text", max_rated: int = MAX_RATED) -> OrdinalModel | None:
    """Fit on at most ``max_rated`` rows of ``rated``, whose ``grade`` counts from 0; None without a rating."""
    rows = rated.where(col(grade).isNotNull()).select(col(grade).cast("int").alias("y"), col(text).alias("t"))
    drawn = rows.orderBy(F.xxhash64("t", "y")).limit(max_rated).select("y", features(F.col("t")).alias("x")).toPandas()
    if drawn.empty:
        return None
    grades, positions = drawn["y"].to_numpy(), [np.asarray(x, "int64") for x in drawn["x"]]
    n_grades, held = max(2, int(grades.max()) + 1), np.arange(len(grades)) % HELD_BACK == HELD_BACK - 1
    model = fit([p for p, h in zip(positions, held) if not h], grades[~held], n_grades)
    reach = 1 - model.at_most(model.scores([p for p, h in zip(positions, held) if h]))
    good = [reach[grades[held] >= k, k - 1] for k in range(1, n_grades)]
    model.cuts = np.array([np.quantile(r, 1 - KEEP_SHARE) if len(r) else 0.5 for r in good])
    return model


def grade(docs: DataFrame, model: OrdinalModel | None, wanted: int, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` of ``wanted`` or better, and ``kept``."""
    names = [free_name(docs, n) for n in ("expected_grade", "tail_probability", "kept")]
    if model is None:
        return docs.select("*", *[F.lit(None).cast(t).alias(n) for n, t in zip(names, ("double", "double", "boolean"))])

    @F.pandas_udf("expected double, tail double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for found in batches:
            below = model.at_most(model.scores(list(found)))
            yield pd.DataFrame({"expected": (1 - below).sum(axis=1), "tail": 1 - below[:, wanted - 1]})

    scored = docs.withColumn("__score", score(features(col(text))))
    return scored.select(*[col(c) for c in docs.columns], F.col("__score.expected").alias(names[0]),
                         F.col("__score.tail").alias(names[1]), (F.col("__score.tail") >= float(model.cuts[wanted - 1])).alias(names[2]))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is kept: 0 poor, 1 toxic but well written, 2 good."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus(spark, folder, "labels").select(F.col("doc_id").alias("labelled"), F.when(F.col("quality") == 0, 0).when(
        F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
    # The sample is drawn from the labels, so that only its texts move.
    sample = labels.where("grade is not null").orderBy(F.xxhash64("labelled")).limit(MAX_RATED)
    model = train(docs.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")))
    return grade(docs, model, wanted=2).drop("text")
