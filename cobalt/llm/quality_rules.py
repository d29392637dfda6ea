"""Quality rules whose limits follow the data: quantile sketches per language and source set each fence.

Every text is measured once. For each (language, source) group a mergeable quantile sketch summarises each
ratio; a ratio far above the middle half of its own group rejects the text. Groups with few texts borrow
the merged sketches of their language, and languages with few texts those of the whole corpus. Two fixed
floors apply everywhere: texts under ``MIN_WORDS`` words and texts that mostly repeat themselves fail.

Defined results: a NULL or empty text has no words and fails; NULL language or source is a group of its
own; equal rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.llm.tables import col, free_name, read_corpus, stored
from cobalt.llm.words import has_word, text_or_empty, total, words
from cobalt.session import bounded_broadcast

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = "[^#*$%&|<>]+"

# Ratio and the least spread it is given, so that a group of almost equal texts keeps some room.
LEAST_SPREAD = {"symbols": 0.01, "repeated_lines": 0.05, "repeated_words": 0.04, "word_length": 0.5}
FENCE_FACTOR = 6.0
# A group needs this many texts for sketches of its own.
MIN_GROUP = 200
SKETCH_K = 200

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct of counts over each whole text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_lines`` with a word, and ``n_dup_lines`` among them equal to an earlier one; ``n_repeat_words``,
    the words inside three-word windows that occur more than once.
    """
    keep = [col(c) for c in docs.columns]
    # One projection per step: each array is then computed once, though later steps use it repeatedly.
    step = docs.select(*keep, words(col(text)).alias("__w"),
                       F.filter(F.split(text_or_empty(col(text)), "\n"), has_word).alias("__lines"))
    step = step.select(
        *keep, "__w", "__lines",
        F.slice(
            F.transform("__w", lambda w, i: F.xxhash64(w, F.get("__w", i + 1), F.get("__w", i + 2))),
            1, F.greatest(F.size("__w") - (WINDOW_WORDS - 1), F.lit(0)),
        ).alias("__h"),
    )
    # Equal windows stand side by side once sorted; texts without any skip the sort.
    step = step.select(
        *keep, "__w", "__lines",
        F.when(
            F.size(F.array_distinct("__h")) < F.size("__h"),
            F.sort_array(F.transform("__h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("__s"),
    )
    step = step.select(
        *keep, "__w", "__lines",
        F.sort_array(F.transform(
            F.filter("__s", lambda x, k: (x.h == F.get("__s", k + 1).h).eqNullSafe(True)
                     | ((k > 0) & (x.h == F.get("__s", k - 1).h))),
            lambda x: x.i,
        )).alias("__at"),
    )
    return step.select(*keep, F.struct(
        F.size("__w").cast("bigint").alias("n_words"),
        F.length(F.array_join("__w", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text_or_empty(col(text)), SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        # A repeated window covers its words from the previous repeated window's end on.
        F.coalesce(total(F.transform("__at", lambda i, k: F.when(
            k > 0, F.least(F.lit(WINDOW_WORDS), i - F.get("__at", k - 1))).otherwise(WINDOW_WORDS))),
            F.lit(0)).cast("bigint").alias("n_repeat_words"),
    ).alias(into))


def base_failed(m: Column) -> Column:
    """Too short, or mostly repeating itself."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def _ratios(m: Column) -> dict[str, Column]:
    per = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
    # One repeated line among a handful says little, so short texts count as ten lines.
    return {"symbols": per(m.n_symbols, m.word_chars),
            "repeated_lines": per(m.n_dup_lines, F.greatest(m.n_lines, F.lit(10))),
            "repeated_words": per(m.n_repeat_words, m.n_words), "word_length": per(m.word_chars, m.n_words)}


def _fence(sketch: Column, least_spread: float) -> Column:
    middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
    return upper + FENCE_FACTOR * F.greatest(upper - middle, F.lit(least_spread))


def fences(measured: DataFrame, lang: str, source: str, measures: str = "measures") -> DataFrame:
    """Upper limit of every ratio for each (language, source), as columns ``lang, source, fences``.

    Only texts that pass the fixed floors shape the limits. Sketches are built where the rows are and
    merged, so a source with a third of all texts costs one sketch per task.
    """
    m = col(measures)
    names = list(LEAST_SPREAD)
    by_source = stored(measured.groupBy(col(lang).alias("lang"), col(source).alias("source")).agg(
        F.count(F.when(~base_failed(m), 1)).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~base_failed(m), r), SKETCH_K).alias(k) for k, r in _ratios(m).items()],
    ), "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k, SKETCH_K).alias(k) for k in names]]
    limits = lambda df: F.when(df.n > 0, F.struct("n", *[_fence(df[k], s).alias(k) for k, s in LEAST_SPREAD.items()]))
    by_lang = by_source.groupBy("lang").agg(*merged)
    by_lang = by_lang.select(F.col("lang").alias("_lang"), limits(by_lang).alias("of_lang"))
    own = by_source.select("lang", "source", limits(by_source).alias("own"))
    overall = by_source.agg(*merged)
    of_all = (overall.select(limits(overall).alias("x")).first() or [None])[0]
    fallback = F.struct(*[F.lit(of_all[k]).alias(k) for k in ("n", *names)]) if of_all else F.lit(None)
    enough = lambda c: F.when(F.col(c).n >= MIN_GROUP, F.col(c))
    return own.join(by_lang, own.lang.eqNullSafe(by_lang._lang), "left").select(
        "lang", "source", F.coalesce(enough("own"), enough("of_lang"), fallback).alias("fences"))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", measures: str = "measures") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` (underscores appended where those names are taken).

    ``measured`` is read twice, first for the limits and then for the verdicts; pass a stored table.
    """
    failed, kept = (free_name(measured, n) for n in ("base_failed", "kept"))
    limit = stored(fences(measured, lang, source, measures), "quality-fences").select(
        F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.col("fences").alias("__fences"))
    joined = measured.join(
        bounded_broadcast(limit),
        col(lang).eqNullSafe(F.col("__lang")) & col(source).eqNullSafe(F.col("__source")), "left")
    m, outside = col(measures), F.lit(False)
    for name, ratio in _ratios(m).items():
        outside = outside | F.coalesce(ratio > F.col("__fences")[name], F.lit(False))
    return joined.select(*[col(c) for c in measured.columns], base_failed(m).alias(failed),
                         (~base_failed(m) & ~outside).alias(kept))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with unchanged columns."""
    measures = free_name(docs, "measures")
    judged = judge(stored(measure(docs, text, measures), "quality-measures"), lang, source, measures)
    return judged.where(col(judged.columns[-1])).select(*[col(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document: doc_id, n_words, the four counts, base_failed, kept."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = judge(stored(measure(docs).drop("text"), "quality-measures"))
    return judged.select("doc_id", *[F.col("measures")[c].alias(c) for c in _COUNTS], "base_failed", "kept")
