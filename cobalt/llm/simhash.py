"""Near-duplicate documents by SimHash fingerprints, matched through their bit counts per segment."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.llm.components import components
from cobalt.llm.spans import let
from cobalt.llm.tables import col, free_name, read_corpus, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Shingles hashed at once, so that a very long text needs little memory.
_BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, as a signed integer.

    Words are runs of characters other than ASCII white space, A-Z in lower case. Each shingle of
    ``shingle_words`` words (the whole sequence when there are fewer) is hashed; a bit is set when more
    than half of the hashes have it. A text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    begin = end - length
    n = max(1, len(words) - shingle_words + 1)
    begin, end = begin[:n], end[len(words) - n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        pairs = zip(begin[at:at + _BLOCK].tolist(), end[at:at + _BLOCK].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column expression for :func:`fingerprint_of`."""

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return run(text)


# Groups of segments of which a cell fixes all but ``MAX_BITS``.
GROUPS = 8


def _pair_counts(bits: Column) -> Column:
    """Bit counts of the 32 two-bit segments of a 64-bit number, two bits each."""
    upper, each = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    one, two = bits.bitwiseXOR(upper).bitwiseAND(each), bits.bitwiseAND(upper).bitwiseAND(each)
    return one.bitwiseOR(F.shiftleft(two, 1))


def _cells(max_bits: int) -> Column:
    """Grid cells of a fingerprint's bit counts, as an array of hashes.

    A fingerprint becomes the vector of bit counts of its 32 two-bit segments. The Manhattan distance of two
    such vectors is at most the number of differing bits, so fingerprints within ``max_bits`` differ in at
    most ``max_bits`` of the ``GROUPS`` groups of segments and share the cell of the others. Groups without a differing
    bit are also equal in the counts of the segments that start one bit later. A cell holds these too, so that
    unrelated fingerprints hardly ever meet.
    """
    width = 64 // GROUPS
    later = sum(((1 << width - 2) - 1) << width * g for g in range(GROUPS))
    counts = F.struct(_pair_counts(F.col("fp")).alias("own"), _pair_counts(F.shiftrightunsigned("fp", 1).bitwiseAND(F.lit(later))).alias("later"))
    masks = [sum(((1 << width) - 1) << (width * g) for g in chosen) for chosen in combinations(range(GROUPS), GROUPS - max_bits)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    # One expression for all masks keeps the plan small.
    each = F.array(*[F.lit(signed(m)) for m in masks])
    return let(counts, lambda c: F.transform(each, lambda m, k: F.xxhash64(k, c.own.bitwiseAND(m), c.later.bitwiseAND(m))))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Components of the distinct fingerprints ``fp`` linked at ``max_bits`` or fewer: (node, root).

    Fingerprints without a link have no row. Members of a cell are first compared with two of them only,
    which joins most of a large group of near copies. All others are then compared within cells that still
    hold several components, and only across components, so no group yields all its pairs.
    """
    if not 0 <= max_bits < GROUPS:
        raise ValueError(f"max_bits must be from 0 to {GROUPS - 1}")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits
    # Each fingerprint yields many cells, so even a small table is dealt out first.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = distinct.repartition(tasks, "fp").select("fp", F.explode(_cells(max_bits)).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    # Spark takes cells to be about as small as the fingerprints or the compressed files they come from, and would
    # broadcast them from its driver; so they are joined by sorting, here and below.
    members = stored(cells.hint("merge").join(shared, "cell"), "simhash-cells")
    first = stored(members.select("fp", F.explode(F.array("low", "high")).alias("pivot")).where("fp <> pivot")
                   .where(near("fp", "pivot")).select(F.col("fp").alias("a"), F.col("pivot").alias("b")).distinct(), "simhash-links")
    known = components(first)
    labelled = members.select("cell", "fp").hint("merge").join(known, F.col("fp") == F.col("node"), "left").select(
        "cell", "fp", F.coalesce("root", "fp").alias("root"))
    mixed = labelled.groupBy("cell").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("cell")
    labelled = stored(labelled.hint("merge").join(mixed, "cell", "left_semi"), "simhash-mixed-cells")
    other = labelled.select("cell", F.col("fp").alias("fp_b"), F.col("root").alias("root_b"))
    across = labelled.hint("merge").join(other, "cell").where(F.col("root") < F.col("root_b")).where(near("fp", "fp_b"))
    return components(first.unionByName(across.select(F.col("fp").alias("a"), F.col("fp_b").alias("b"))))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fp (signed fingerprint), component_id.

    ``component_id`` is the smallest document id reachable over links of ``max_bits`` or fewer differing
    bits. Equal fingerprints are collapsed before anything is compared. NULL, empty and blank texts have
    fingerprint 0 and are linked like any other; rows with a NULL id belong to components but never name
    them, and a component of such rows alone has a NULL id; repeated rows stay repeated.
    """
    marked = stored(docs.select(col(doc_id).alias("doc_id"), fingerprints(col(text), shingle_words).alias("fp")), "simhash")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "simhash-distinct")
    linked = link_fingerprints(distinct.select("fp"), max_bits)
    # These tables have a row per document or fingerprint. Their files are small enough for Spark to broadcast them, which
    # would gather all documents in its driver; so they are joined by sorting too.
    rooted = distinct.hint("merge").join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.hint("merge").join(named, "root").select("fp", "component_id")
    return marked.hint("merge").join(classes, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id; columns are unchanged.

    Rows with a NULL id stay. Rows that share an id are one document and stay or go together.
    """
    classes = near_duplicates(docs.where(col(doc_id).isNotNull()), doc_id, text, shingle_words, max_bits)
    extra = classes.groupBy("doc_id").agg(F.min("component_id").alias("c")).where("doc_id <> c")
    gone = extra.select(F.col("doc_id").alias(free_name(docs, "__gone")))
    return docs.join(gone, col(doc_id) == col(gone.columns[0]), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hexadecimal digits), component_id."""
    found = near_duplicates(read_corpus(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
