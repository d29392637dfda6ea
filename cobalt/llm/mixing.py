"""Mixing a corpus to target shares of tokens per source, language and topic.

Iterative proportional fitting rakes the tokens of every (source, language, topic) cell until each of the
three marginals meets its target. The ratio of raked to present tokens weights the documents of a cell, and
one scale turns weights into probabilities that keep the wanted share of all tokens. Documents are then drawn
by a hash of their id and text, so a rerun draws the same ones.

Topics come from a column of the caller's, from words that name them, or are strata by each text's most frequent long
word. ``topic_words`` learns such names: words whose uses cluster in few texts of their language more than chance would
have it (residual inverse document frequency). It costs several times what the mixing does, so it runs on request only.

Cells are counted where the rows are, so a source with a third of all documents costs no more than others.

Defined results: NULL in a dimension is a value of its own; a text without words has no tokens and is drawn
like the others of its cell; rows equal in id and text are drawn together; an empty table gives no rows. Targets that
can't all be met, or not within ``MAX_STEPS``, give the last fit, a warning, and the share of tokens it is off.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobalt.llm.tables import col, free_name, read_corpus, stored
from cobalt.llm.words import text_or_empty, words
from cobalt.session import bounded_broadcast

DIMENSIONS = ("source", "lang", "topic")
# A target share grows as the present share to this power: 1 keeps the mix, 0 makes all values equal.
EXPONENTS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
KEEP_TOKENS = 0.8
TOPICS = 16
STRATA = 16
# Shorter words say little about a topic.
TOPIC_WORD_LENGTH = 6
MAX_STEPS = 30
TOLERANCE = 0.005
# Up to so many cells are raked in one task, which spares a shuffle for each dimension and step.
CELLS_PER_TASK = 200_000
STEPS_PER_TABLE = 5
_SEED = 17
_NONE = "(none)"


def _named(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(_NONE))


def _terms(text: Column) -> Column:
    """The runs of at least ``TOPIC_WORD_LENGTH`` letters in a text, lower-cased."""
    return F.filter(F.split(F.lower(text_or_empty(text)), r"[^\p{L}]+"), lambda w: F.length(w) >= TOPIC_WORD_LENGTH)


def topic_words(docs: DataFrame, text: str = "text", lang: str = "lang", topics: int = TOPICS) -> list[str]:
    """At most ``topics`` words that name what texts are about, from counts over all of ``docs``.

    A word spread by chance over the texts of its language is in a share of ``1 - exp(-uses / texts)`` of them. Words of
    a topic are in fewer, as their uses cluster. The bits between both shares, times the texts that hold the word, rank it.
    """
    terms = docs.select(_named(col(lang)).alias("lang"), F.sort_array(_terms(col(text))).alias("terms"))
    uses = terms.select("lang", F.inline(F.transform("terms", lambda w, i: F.struct(
        w.alias("word"), ((i == 0) | (w != F.get("terms", i - 1))).alias("first")))))
    counts = uses.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("uses"), F.count_if("first").alias("texts"))
    sizes = docs.groupBy(_named(col(lang)).alias("lang")).agg(F.count(F.lit(1)).alias("all"))
    bits = F.log2(F.col("all") / F.col("texts")) + F.log2(1 - F.exp(-F.col("uses") / F.col("all")))
    ranked = counts.join(bounded_broadcast(sizes), "lang").groupBy("word").agg(F.sum(F.col("texts") * bits).alias("score"))
    return [r.word for r in ranked.where("score > 0").orderBy(F.round("score", 6).desc(), "word").limit(topics).collect()]


def describe(docs: DataFrame, text: str = "text", source: str = "source", lang: str = "lang", into: str = "mix",
             topic: str | None = None, topics: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with a struct of tokens (words of the whole text), source, lang and topic.

    The topic is the value of column ``topic``, if given, or else the word among ``topics`` (see :func:`topic_words`) that
    the text uses most, of several the last in order; texts without any have "(none)". With neither, it is a stratum: the
    text's most frequent long word, hashed to one of ``STRATA``, or -1 for texts without one.
    """
    keep = [col(c) for c in docs.columns]
    step = docs.select(*keep, words(col(text)).alias("__w"))
    if topic is not None:
        most = col(topic)
    elif topics is not None:
        step = step.select(*keep, "__w", F.filter(_terms(col(text)), lambda w: w.isin(list(topics))).alias("__t"))
        most = F.array_max(F.transform(F.array_distinct("__t"), lambda w: F.struct(
            F.size(F.filter("__t", lambda v: v == w)).alias("n"), w.alias("word")))).word
    else:
        step = step.select(*keep, "__w", F.sort_array(F.transform(
            F.filter("__w", lambda w: F.length(w) >= TOPIC_WORD_LENGTH), lambda w: F.xxhash64(F.lower(w)))).alias("__h"))
        # Positions where a new word begins among the sorted hashes; the longest run is the most frequent word.
        step = step.select(*keep, "__w", "__h", F.filter(F.transform("__h", lambda h, i: F.when(
            (i == 0) | (h != F.get("__h", i - 1)), i)), lambda i: i.isNotNull()).alias("__at"))
        runs = F.transform("__at", lambda i, k: F.struct(
            (F.coalesce(F.get("__at", k + 1), F.size("__h")) - i).alias("n"), F.get("__h", i).alias("h")))
        most = F.coalesce(F.pmod(F.array_max(runs).h, F.lit(STRATA)), F.lit(-1))
    return step.select(*keep, F.struct(F.size("__w").cast("bigint").alias("tokens"), _named(col(source)).alias("source"),
                                       _named(col(lang)).alias("lang"), _named(most).alias("topic")).alias(into))


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float]) -> DataFrame:
    """``cells`` (the dimensions and ``tokens``) with ``raked`` tokens that meet the target of every dimension.

    A target is either shares by value, scaled to the values present, or an exponent of the present shares.
    ``off_target`` is the largest share of all tokens by which a dimension still misses its target.
    """
    total, n_cells = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count(F.lit(1))).first()
    together = lambda df: df.coalesce(1) if n_cells <= CELLS_PER_TASK else df
    cells, goals = together(cells), {}
    for d, target in targets.items():
        present = cells.groupBy(d).agg(F.sum("tokens").alias("t"))
        if isinstance(target, Mapping):
            share = F.coalesce(*[F.when(F.col(d) == k, F.lit(float(v))) for k, v in target.items()], F.lit(0.0))
        else:
            share = F.pow(F.col("t") / F.lit(float(total or 1)), F.lit(float(target)))
        present = present.select(d, F.when(F.col("t") > 0, share).otherwise(0.0).alias("g"))
        norm = present.agg(F.sum("g")).first()[0] or 1.0
        goals[d] = stored(present.select(d, (F.col("g") * F.lit(total / norm)).alias("goal")), "mix-goals")
    current = cells.withColumn("raked", F.col("tokens").cast("double"))
    for d, goal in goals.items():
        current = current.join(goal.withColumnRenamed("goal", f"__goal_{d}"), d)
    # Sums beside each cell need no shuffle in one task, so several steps fit into one plan.
    few = n_cells <= CELLS_PER_TASK
    per_table = STEPS_PER_TABLE if few else 1
    for _ in range(0, MAX_STEPS, per_table):
        for d in [*goals] * per_table:
            summed = current.withColumn("__s", F.sum("raked").over(Window.partitionBy(d))) if few else current.join(
                current.groupBy(d).agg(F.sum("raked").alias("__s")), d)
            factor = F.coalesce(F.try_divide(F.col(f"__goal_{d}"), F.col("__s")), F.lit(0.0))
            current = summed.withColumn("raked", F.col("raked") * factor).drop("__s")
        current = together(stored(current, "mix-raked"))
        # The last dimension fits exactly after each step; the others tell how far the fit still is.
        off = [current.groupBy(d).agg(F.abs(F.sum("raked") - F.first(f"__goal_{d}")).alias("off")).agg(F.sum("off").alias("off"))
               for d in [*goals][:-1]]
        missed = (reduce(DataFrame.unionAll, off).agg(F.max("off")).first()[0] or 0.0) / (total or 1) if off else 0.0
        if missed <= TOLERANCE:
            break
    else:
        warnings.warn(f"the mix still misses its targets by {missed:.1%} of the tokens after {MAX_STEPS} steps", stacklevel=2)
    return current.select(*cells.columns, "raked", F.lit(missed).alias("off_target"))


def probabilities(raked: DataFrame, keep_tokens: float = KEEP_TOKENS) -> DataFrame:
    """``raked`` cells with ``weight`` and the ``probability`` that keeps ``keep_tokens`` of all tokens.

    A probability is the weight times one scale, at most 1. The scale is found by evaluating many candidates
    in one pass and narrowing their range. Cells without tokens keep the same share of their rows.
    """
    weighted = raked.withColumn("weight", F.coalesce(F.try_divide("raked", "tokens"), F.lit(float(keep_tokens))))
    total, least = weighted.agg(F.sum("tokens"), F.min(F.when(F.col("raked") > 0, F.col("weight")))).first()
    if not total or least is None:
        return weighted.withColumn("probability", F.lit(float(keep_tokens)))
    low, high = math.log(keep_tokens) - 30, math.log(1 / least)
    for _ in range(4):
        tries = [low + (high - low) * k / 32 for k in range(33)]
        kept = weighted.agg(*[F.sum(F.least(F.lit(1.0), F.col("weight") * math.exp(t)) * F.col("tokens")) for t in tries]).first()
        k = next((k for k, v in enumerate(kept) if v >= keep_tokens * total), 32)
        low, high = tries[max(0, k - 1)], tries[k]
    return weighted.withColumn("probability", F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") * math.exp(high)))
                               .otherwise(float(keep_tokens)))


def draw(described: DataFrame, key: list[Column], targets: Mapping[str, Mapping[str, float] | float] = EXPONENTS,
         keep_tokens: float = KEEP_TOKENS, mix: str = "mix") -> DataFrame:
    """``described`` (a stored table) with a struct ``<mix>_drawn`` of weight, probability, off_target and sampled."""
    m = col(mix)
    cells = stored(described.groupBy(*[m[d].alias(d) for d in DIMENSIONS]).agg(F.sum(m.tokens).alias("tokens")), "mix-cells")
    chances = stored(probabilities(rake(cells, targets), keep_tokens), "mix-chances").select(
        *[F.col(d).alias(f"__{d}") for d in DIMENSIONS], F.col("weight").alias("__weight"), F.col("probability").alias("__p"), F.col("off_target").alias("__off"))
    joined = described.join(bounded_broadcast(chances), [m[d] == F.col(f"__{d}") for d in DIMENSIONS])
    chance = F.pmod(F.xxhash64(F.lit(_SEED), *key), F.lit(1 << 53)) / float(1 << 53)
    return joined.select(*[col(c) for c in described.columns], F.struct(
        F.col("__weight").alias("weight"), F.col("__p").alias("probability"), F.col("__off").alias("off_target"),
        (chance < F.col("__p")).alias("sampled")).alias(f"{mix}_drawn"))


def mix_to_targets(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | float] = EXPONENTS,
                   keep_tokens: float = KEEP_TOKENS, doc_id: str = "doc_id", text: str = "text",
                   topic: str | None = None, topics: Sequence[str] | None = None) -> DataFrame:
    """The drawn rows of ``docs``, with unchanged columns; ``topic`` and ``topics`` as in :func:`describe`."""
    mix = free_name(docs, "__mix")
    described = stored(describe(docs, text, into=mix, topic=topic, topics=topics), "mix-described")
    return draw(described, [col(doc_id), col(text)], targets, keep_tokens, mix).where(
        col(f"{mix}_drawn").sampled).select(*[col(c) for c in docs.columns])


def document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its cell, weight, probability and whether it is drawn."""
    docs = read_corpus(spark, folder, "documents")
    described = stored(describe(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), "mix"), "mix-described")
    return draw(described, [F.col("doc_id"), F.col("text_hash")]).select("doc_id", "mix.*", "mix_drawn.*")
