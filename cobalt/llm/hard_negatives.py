"""Hard negatives for training embeddings, found through summaries of vector segments.

For a chosen vector, the anchor, the closest vectors of its own label are its positives. Hard negatives are the
vectors of other labels that score just below a positive. They teach a model the most; those above it are
probably mislabelled and are left out.

Every vector is summarised by the mean and the deviation of its segments. The product of two means, with the product of
the deviations added or taken away, bounds what a segment adds to an inner product. A pair that the few long segments of
the first level can't rule out is judged again by the shorter ones of the next, and only what is left is scored exactly.

Anchors are taken in blocks of bounded size. Each block is sent to all tasks, which pass over their share of the rows and
keep the best few per anchor; so no row is shuffled, and memory depends on the size of a block only.

Scores are inner products of whole numbers: each component times ``SCALE``, rounded down. Defined results: rows without an id or
label, and rows whose vector is NULL or has a NULL or non-finite component, take no part; shorter vectors count as filled up
with zeros; equal scores are ordered by id; rows with the anchor's own id are no partners of it; other repeated rows count as
often as they occur; an anchor without a positive, or a positive without a negative in range, gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobalt.llm.tables import col, stored

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of its positive's score.
LEAST_PERCENT = 80
SCALE = 256
# Segments per vector, level by level.
LEVELS = (4, 16)
# Anchors sent to the tasks at once, and those compared at once within a task.
BLOCK, CHUNK = 50_000, 512
# Relative room for rounding errors in the bounds.
_SLACK = 1e-9
_PARTNER = "anchor int, slot int, partner_id long, score long"


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding") -> DataFrame:
    """Usable rows as (id, label, v), the vector's components scaled and rounded down to whole numbers."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    usable = col(vec_id).isNotNull() & col(label).isNotNull() & col(embedding).isNotNull() & F.forall(col(embedding), finite)
    return vectors.where(usable).select(col(vec_id).cast("long").alias("id"), col(label).cast("long").alias("label"),
                                        F.transform(col(embedding), lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))


class Segments:
    """Vectors of equal width with the mean and deviation of their segments at every level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list, width: int):
        self.ids, self.labels = ids.astype("int64"), labels.astype("int64")
        self.v = np.zeros((len(ids), width), "int64")
        for row, vector in zip(self.v, vectors):
            row[:len(vector)] = vector
        self.levels = []
        for segments in LEVELS:
            size = -(-width // segments)
            parts = np.zeros((len(ids), segments * size))
            parts[:, :width] = self.v
            parts = parts.reshape(len(ids), segments, size)
            self.levels.append((parts.mean(2) * np.sqrt(size), np.sqrt(((parts - parts.mean(2, keepdims=True)) ** 2).sum(2))))

    def take(self, at) -> Segments:
        some = object.__new__(Segments)
        some.ids, some.labels, some.v = self.ids[at], self.labels[at], self.v[at]
        some.levels = [(means[at], deviations[at]) for means, deviations in self.levels]
        return some


def scores(anchors: Segments, rows: Segments, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Scores of all ``wanted`` pairs from each anchor's ``low`` to its ``high``; minus infinity for other pairs.

    ``wanted`` is narrowed level by level before anything is scored. Scores are exact up to 2**53.
    """
    for (mean_a, dev_a), (mean_b, dev_b) in zip(anchors.levels, rows.levels):
        middle, spread = mean_a @ mean_b.T, dev_a @ dev_b.T
        spread += _SLACK * (np.abs(middle) + spread) + 1e-6
        wanted = wanted & (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
    found = np.full(wanted.shape, -np.inf)
    a, b = np.flatnonzero(wanted.any(1)), np.flatnonzero(wanted.any(0))
    if len(a) and len(b):
        left = wanted[np.ix_(a, b)]
        exact = anchors.v[a].astype("float64") @ rows.v[b].astype("float64").T
        found[np.ix_(a, b)] = np.where(left & (exact >= low[a, None]) & (exact <= high[a, None]), exact, -np.inf)
    return found


class Best:
    """The best ``k`` partners of each of ``n`` places: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.k, self.place, self.score, self.id = k, *(np.zeros(0, "int64") for _ in range(3))
        self.least = np.full(n, -np.inf)  # the k-th best score, once there are k

    def add(self, first: int, found: np.ndarray, ids: np.ndarray) -> None:
        """Offer a table of scores, one row per place from ``first`` on, one column per id in ascending order."""
        n, k = found.shape[1], self.k
        worst = np.maximum(np.partition(found, n - k, axis=1)[:, n - k] if n > k else np.full(len(found), -np.inf),
                           self.least[first:first + len(found)])[:, None]
        # Of many equal scores only the smallest ids can matter.
        tie = (found == worst) & np.isfinite(found)
        at, column = np.nonzero((found > worst) | tie & (np.cumsum(tie, axis=1) <= k))
        if not len(at):
            return
        place, score, id_ = (np.concatenate(x) for x in (
            (self.place, at + first), (self.score, found[at, column].astype("int64")), (self.id, ids[column])))
        order = np.lexsort((id_, -score, place))
        place, score, id_ = place[order], score[order], id_[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        self.place, self.score, self.id = (x[rank < k] for x in (place, score, id_))
        full = rank == k - 1
        self.least[place[full]] = score[full]


def _partners(rows: DataFrame, anchors: DataFrame, width: int, positives: list[np.ndarray] | None) -> DataFrame:
    """Best partners of one block of anchors, from each task: rows of their label, or negatives of each positive's score."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors["id"].to_numpy(), anchors["label"].to_numpy(), list(anchors["v"]), positives))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, vectors, limits = sent.value
        block = Segments(ids, labels, vectors, width)
        slots = [Best(len(ids), POSITIVES)] if limits is None else [Best(len(ids), NEGATIVES) for _ in limits]
        for batch in batches:
            batch = batch.sort_values("id")
            others = Segments(batch["id"].to_numpy(), batch["label"].to_numpy(), list(batch["v"]), width)
            for first in range(0, len(ids), CHUNK):
                part = slice(first, first + CHUNK)
                some = block.take(part)
                same = some.labels[:, None] == others.labels[None, :]
                if limits is None:
                    wanted = same & (some.ids[:, None] != others.ids[None, :])
                    slots[0].add(first, scores(some, others, slots[0].least[part], np.full(len(some.ids), np.inf), wanted), others.ids)
                    continue
                high = [score[part] for score in limits]
                low = [np.maximum(np.where(h >= 0, LEAST_PERCENT * h / 100 * (1 - _SLACK), np.inf), s.least[part]) for h, s in zip(high, slots)]
                found = scores(some, others, np.min(low, axis=0), np.max(high, axis=0), ~same)
                for slot, h in zip(slots, high):
                    fits = (found <= h[:, None]) & (100 * found >= LEAST_PERCENT * h[:, None])
                    slot.add(first, np.where(fits, found, -np.inf), others.ids)
        for k, best in enumerate(slots):
            yield pd.DataFrame({"anchor": best.place, "slot": k, "partner_id": best.id, "score": best.score})

    return rows.mapInPandas(run, _PARTNER)


def _first(partners: DataFrame, n: int) -> DataFrame:
    """The first ``n`` partners per anchor and slot over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "partner_id")
    return partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", label: str = "label", embedding: str = "embedding",
         block: int = BLOCK) -> DataFrame:
    """Hard negatives of every row for which ``is_anchor``, a condition on the column ``id``, holds.

    Columns: anchor_id, positive_id, rank (from 1, per anchor and positive), negative_id, positive_score, negative_score.
    """
    rows = stored(whole_vectors(vectors, vec_id, label, embedding), "whole-vectors")
    n, width = rows.agg(F.count(F.when(is_anchor, 1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks, result = -(-n // block), None
    for b in range(max(1, blocks)):
        chosen = rows.where(is_anchor & (F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == b)).toPandas()
        positives = _first(_partners(rows, chosen, max(1, width), None), POSITIVES).toPandas()
        limits = [np.full(len(chosen), -1.0) for _ in range(POSITIVES)]
        for r in positives.itertuples():
            limits[r.rank - 1][r.anchor] = r.score
        ids = chosen["id"].to_numpy()
        named = pd.DataFrame({"anchor": positives["anchor"].astype("int32"), "slot": (positives["rank"] - 1).astype("int32"), "positive_score": positives["score"].astype("int64"),
                              "anchor_id": ids[positives["anchor"].to_numpy("int64")] if len(ids) else positives["score"].astype("int64"),
                              "positive_id": positives["partner_id"].astype("int64")})
        pairs = rows.sparkSession.createDataFrame(named, "anchor int, slot int, positive_score long, anchor_id long, positive_id long")
        found = stored(_first(_partners(rows, chosen, max(1, width), limits), NEGATIVES).join(F.broadcast(pairs), ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives")
        result = found if result is None else result.unionByName(found)
    return result
