"""Removal of passages that repeat across the corpus, cut where the content says so.

Each text is cut into chunks of lines. Whether a chunk begins at a line depends on a hash rolled over the hashes of the
lines beside that place, so the same passage is cut at the same places wherever it stands and
whatever precedes it. A chunk that occurs more than once stays where it occurs first (smallest document
id, then earliest line) and is removed elsewhere, after its bytes were compared with the ones that stay.

A passage's first and last lines can share a chunk with lines around it. So each text is cut ``CUTS`` times over, under
independent conditions: half of them look at the two lines after a place, which finds where passages begin, half at the
two before it, which finds where they end. One more cut makes every line of ``MIN_CHARS`` or more a chunk of its own, so
that long lines are found whatever stands around them. A line is only ever removed in favour of an equal one at an
earlier place, so one copy of each always stays.

Only passages go: repeated lines that stand together and have ``MIN_CHARS`` characters (about forty words) between
them. A closing brace, an import or a short formula stays, however often it occurs.

Defined results: a NULL text stays NULL and an empty one empty; a text made of repeated chunks only becomes
empty and its row stays; rows equal in id and text are one document and are treated alike; a NULL id
sorts first; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.llm.tables import col, read_corpus, stored
from cobalt.session import DEFAULT_BROADCAST_BYTES

# One line in this many ends a chunk.
DIVISOR = 2
# Independent boundary conditions.
CUTS = 4
MIN_CHARS = 200
# Shorter lines are no chunk by themselves.
MIN_LINE_CHARS = 40


def _begins(cut: int) -> Column:
    """Lines that begin a chunk under condition ``cut``: the first one, and those where the hash of two neighbouring lines meets it."""
    pair = lambda i: F.get("rolled", i - 1 if cut % 2 else i + 1)
    return F.filter(F.sequence(F.lit(0), F.size("h") - 1), lambda i: (i == 0) | (F.pmod(F.shiftright(pair(i), 8 * cut), F.lit(DIVISOR)) == 0))


def _chunks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per chunk and cut: doc, text_hash, line, n_lines, hash. Only hashes of lines are put together, never texts."""
    step = docs.where(col(text).isNotNull()).select(
        col(doc_id).alias("doc"), F.xxhash64(col(text)).alias("text_hash"), F.split(col(text), "\n").alias("lines"))
    step = step.select("doc", "text_hash", F.transform("lines", lambda line: F.xxhash64(line)).alias("h"),
                       F.transform("lines", lambda line: F.length(line)).alias("chars"))
    # The hash of each line and the one before it.
    step = step.select("*", F.transform("h", lambda h, i: F.xxhash64(h, F.get("h", i - 1))).alias("rolled"))
    step = step.select("doc", "text_hash", "h", "chars", *[_begins(k).alias(f"begins{k}") for k in range(CUTS)])
    chunk = lambda line, n: F.struct(line.alias("line"), n.alias("n_lines"), F.xxhash64(F.slice("h", line + 1, n)).alias("hash"))
    present = lambda chunks: F.filter(chunks, lambda c: c.isNotNull())
    size = lambda name, line, k: F.coalesce(F.get(name, k + 1), F.size("h")) - line
    cut = lambda name: present(F.transform(name, lambda line, k: F.when(
        (size(name, line, k) > 1) | (F.get("chars", line) >= MIN_LINE_CHARS), chunk(line, size(name, line, k)))))
    long_lines = present(F.transform("chars", lambda n, i: F.when(n >= MIN_CHARS, chunk(i, F.lit(1)))))
    cuts = F.explode(F.array(long_lines, *[cut(f"begins{k}") for k in range(CUTS)]))
    return step.select("doc", "text_hash", cuts.alias("cut")).select("doc", "text_hash", F.inline("cut"))


def repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Chunks that stand elsewhere before: doc, text_hash, line, n_lines.

    Hashes alone find the repeats. Only chunks with a repeated hash are then cut out of the texts and
    compared byte by byte with the first one.
    """
    place = F.struct("doc", "text_hash", "line")
    hashes = stored(_chunks(docs, doc_id, text), "chunk-hashes")
    # Several cuts may yield one span, so a repeat is a second place rather than a second row.
    repeats = stored(hashes.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where("first < last").drop("last"), "repeated-hashes")
    found = hashes.join(repeats, "hash").select("doc", "text_hash", F.struct(
        "line", "n_lines", "hash", F.col("first").eqNullSafe(place).alias("is_first")).alias("chunk"))
    held = stored(found.groupBy(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash")).agg(F.collect_set("chunk").alias("__chunks")), "repeats-by-text")
    # Sent to all tasks only while small, each chunk taking some 48 bytes.
    held = F.broadcast(held) if (held.agg(F.sum(F.size("__chunks") + 1)).first()[0] or 0) * 48 <= DEFAULT_BROADCAST_BYTES else held
    texts = docs.select(col(doc_id).alias("doc"), col(text).alias("text")).join(
        held, F.col("doc").eqNullSafe(F.col("__doc")) & (F.xxhash64("text") == F.col("__hash")))
    pieces = texts.select("doc", F.col("__hash").alias("text_hash"), F.split("text", "\n").alias("lines"), "__chunks").select(
        "doc", "text_hash", F.explode(F.transform("__chunks", lambda c: F.struct(
            c.line.alias("line"), c.n_lines.alias("n_lines"), c.hash.alias("hash"), c.is_first.alias("is_first"),
            F.array_join(F.slice("lines", c.line + 1, c.n_lines), "\n").alias("chunk")))).alias("c")).select("doc", "text_hash", "c.*")
    pieces = stored(pieces, "repeated-chunks")
    first = pieces.where("is_first").groupBy("hash").agg(F.any_value("chunk").alias("kept_chunk"))
    later = pieces.where("not is_first").join(first, "hash").where(F.col("chunk") == F.col("kept_chunk"))
    return later.select("doc", "text_hash", "line", "n_lines")


def _passages(lines: str, repeated: str) -> Column:
    """Stretches of neighbouring ``repeated`` lines (ascending positions) with ``MIN_CHARS`` characters, as (first, last)."""
    starts = F.filter(F.transform(repeated, lambda line, i: F.when((i == 0) | (F.get(repeated, i - 1) < line - 1), i)), lambda i: i.isNotNull())
    ends = F.filter(F.transform(repeated, lambda line, i: F.when((i == F.size(repeated) - 1) | (F.get(repeated, i + 1) > line + 1), i)), lambda i: i.isNotNull())
    stretches = F.zip_with(starts, ends, lambda a, b: F.struct(F.get(repeated, a).alias("first"), F.get(repeated, b).alias("last")))
    chars = lambda s: F.aggregate(F.slice(lines, s.first + 1, s.last - s.first + 1), F.lit(0), lambda n, line: n + F.length(line))
    return F.filter(stretches, lambda s: chars(s) >= MIN_CHARS)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           removed_lines: str | None = None) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; every row stays.

    ``removed_lines`` names an extra column for the number of lines taken from each text.
    """
    all_lines = lambda spans: F.array_sort(F.array_distinct(F.flatten(F.transform(spans, lambda r: F.sequence(r.line, r.line + r.n_lines - 1)))))
    gone = repeated_chunks(docs, doc_id, text).groupBy("doc", "text_hash").agg(F.collect_set(F.struct("line", "n_lines")).alias("__gone"))
    gone = gone.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash"), all_lines(F.col("__gone")).alias("__repeated"))
    joined = docs.join(gone, (F.xxhash64(col(text)) == F.col("__hash")) & col(doc_id).eqNullSafe(F.col("__doc")), "left")
    keep = [col(c) for c in docs.columns]
    cut = joined.select(*keep, "__repeated", F.when(F.col("__repeated").isNotNull(), F.split(col(text), "\n")).alias("__lines"))
    cut = cut.select(*keep, "__lines", F.flatten(F.transform(_passages("__lines", "__repeated"), lambda s: F.sequence(s.first, s.last))).alias("__gone"))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__gone"))
    kept = F.when(F.coalesce(F.size("__gone"), F.lit(0)) <= 0, col(text)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("__lines", i)), "\n"))
    return cut.select(*[(kept.alias(c) if c == text else col(c)) for c in docs.columns],
                      *([F.greatest(F.coalesce(F.size("__gone"), F.lit(0)), F.lit(0)).alias(removed_lines)] if removed_lines else []))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after removal: doc_id, removed_lines, text."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, removed_lines="removed_lines").select("doc_id", "removed_lines", "text")
