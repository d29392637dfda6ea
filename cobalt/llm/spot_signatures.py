"""Document fingerprints from spot signatures: what follows the common words of a text.

Common words (articles, prepositions, auxiliaries) stand all over running prose but rarely in lists, menus or
other boilerplate. Each one that is followed by content words anchors a signature: the anchor and the chain of
the next content words. The set of signatures is the fingerprint. Two fingerprints are compared by the Jaccard
similarity of their sets, which the set sizes bound from above: texts whose sizes differ too much are never
compared.

Defined results: a text without any signature is represented by one for its whole sequence of words, so equal texts
always have equal fingerprints; NULL reads as the empty text; repeated rows stay repeated, and rows without an id have
results like any other; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobalt.llm.components import classes_in_cells
from cobalt.llm.tables import col, settled, stored
from cobalt.llm.words import text_or_empty, words
from cobalt.session import bounded_broadcast

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf aus das dem den der des die ein eine im ist mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les ne par pas pour que qui sur un une "
    "al con del el es lo los las no para por se su una y"
).split()
CHAIN = 2
SIMILARITY = 0.8


def with_signatures(docs: DataFrame, text: str = "text", into: str = "signatures") -> DataFrame:
    """``docs`` with the sorted array of its texts' distinct signature hashes."""
    keep = [col(c) for c in docs.columns]
    bare = F.transform(words(col(text)), lambda w: F.lower(w))
    step = docs.select(*keep, bare.alias("__w"))
    # Positions of content words; a signature starts at each one that directly follows an anchor.
    step = step.select(*keep, "__w", F.filter(F.transform("__w", lambda w, i: F.when(~w.isin(ANCHORS), i)),
                                              lambda i: i.isNotNull()).alias("__at"))
    chain = lambda k: [F.get("__w", F.get("__at", k + j)) for j in range(1, CHAIN)]
    found = F.transform("__at", lambda i, k: F.when(
        (i > 0) & (i - F.coalesce(F.get("__at", k - 1), F.lit(-1)) > 1) & (k + CHAIN <= F.size("__at")),
        F.xxhash64(F.get("__w", i - 1), F.get("__w", i), *chain(k))))
    step = step.select(*keep, "__w", F.array_distinct(F.filter(found, lambda h: h.isNotNull())).alias("__s"))
    whole = F.array(F.xxhash64(F.array_join("__w", " ")))
    return step.select(*keep, F.sort_array(F.when(F.size("__s") > 0, F.col("__s")).otherwise(whole)).alias(into))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if their sizes keep it below ``least``."""
    common = F.size(F.array_intersect(a, b))
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    return F.when(bound < least, 0.0).otherwise(common / (F.size(a) + F.size(b) - common))


def as_text(signatures: Column) -> Column:
    """A fingerprint as text: sixteen hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def _parities(signatures: Column) -> Column:
    """Whether an odd number of signatures falls into each of 64 classes, as the bits of a number."""
    one = lambda s: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(s, F.lit(64)).cast("int"))
    return F.aggregate(signatures, F.lit(0).cast("bigint"), lambda bits, s: bits.bitwiseXOR(one(s)))


def _classes(marked: DataFrame, similarity: float) -> DataFrame:
    """For a stored table of (doc_id, s, node), ``node`` being a hash of the set ``s``: the ``class_id`` of every node.

    Equal sets are collapsed first. Sets are then partitioned by size, each partition spanning the sizes that can
    still reach the similarity, and a set meets only its own partition and the next. There two sets are compared
    if they share one of their rarest signatures: more than ``1 - similarity`` of a set can't be missing.
    """
    sets = stored(marked.groupBy("node").agg(F.min("doc_id").alias("least_id"), F.any_value("s").alias("s")).select(
        "*", F.size("s").alias("size"), _parities(F.col("s")).alias("parities")), "spot-sets")
    shared = stored(sets.select(F.explode("s").alias("sig")).groupBy("sig").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-signatures")
    # Fewer signatures than this can't be alike enough without being equal.
    found = sets.where(F.col("size") > similarity / (1 - similarity) - 1 - 1e-9).select("node", F.explode("s").alias("sig")).join(shared, "sig")
    ordered = found.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "sig"))).alias("o")).join(sets.select("node", "size", "parities"), "node")
    # Signatures found in one set only come first; they can't be shared but count towards the prefix.
    single = F.col("size") - F.size("o")
    length = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9).cast("int") + 1
    part = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(1 / similarity))).cast("int")
    prefix = F.slice("o", F.lit(1), F.greatest(length - single, F.lit(0)))
    about = lambda x, i: F.struct(F.col("size"), F.col("parities"), F.col("part"), x.sig.alias("sig"), i.alias("before"), (F.size("o") - i).alias("left"), F.col("prefix.sig").alias("prefix"))
    keyed = ordered.select("node", "size", "parities", "o", part.alias("part"), prefix.alias("prefix"))
    keyed = stored(keyed.select("node", "part", F.transform("prefix", about).alias("abouts")), "signature-prefixes").select(
        "node", "part", F.explode("abouts").alias("about"))
    cells = keyed.select("node", F.explode(F.array("part", F.col("part") - 1)).alias("cell"), "about").select(
        "node", F.xxhash64("about.sig", "cell").alias("cell"), F.col("about").withField("own", F.col("about.part") == F.col("cell")).alias("about"))
    # Sets in the same order share at most what comes before a common signature in both, and what is left from there in both;
    # signatures found in one set only don't count. They differ in at least as many as their parities do.
    # Two sets with several common signatures meet at the first.
    differ = lambda a, b: F.bit_count(a.parities.bitwiseXOR(b.parities))
    may = lambda a, b: (a.own | b.own) & (differ(a, b) <= (1 - similarity) / (1 + similarity) * (a.size + b.size) + 1e-6) & (F.least(a.before, b.before) + F.least(a.left, b.left) >= similarity / (1 + similarity) * (a.size + b.size) - 1e-6) & (
        F.get(F.array_intersect(a.prefix, b.prefix), F.lit(0)) == a.sig)
    left, right = (sets.select(F.col("node").alias(n), F.col("s").alias(f"s_{n}")) for n in ("a", "b"))
    alike = lambda pairs: pairs.join(left, "a").join(right, "b").where(likeness(F.col("s_a"), F.col("s_b"), similarity) >= similarity)
    linked = classes_in_cells(cells, alike, may).withColumnRenamed("node", "linked")
    rooted = sets.join(linked, F.col("node") == F.col("linked"), "left").select("node", "least_id", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("class_id"))
    return rooted.join(named, "root").select("node", "class_id")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: doc_id and class_id, the smallest id reachable over links of ``similarity``."""
    marked = stored(with_signatures(docs, text, "__s").select(col(doc_id).alias("doc_id"), F.col("__s").alias("s"))
                    .withColumn("node", F.xxhash64("s")), "spot-signatures")
    return marked.join(_classes(marked, similarity), "node").select("doc_id", "class_id")


def compare_versions(versions: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """How alike the fingerprint of each text is to those of an edited version and of another document.

    ``versions`` has doc_id, text, edited_text and next_id, the id of the other document. The result has one row for each of its rows:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (0 to 1) and class_id, the
    smallest id among the near copies of the text. Where several rows have the id ``next_id``, the text with the smallest
    hash counts; where none has, ``near_next`` is NULL.
    """
    edited = text_or_empty(F.col("edited_text"))
    rows = versions.select("doc_id", "next_id", text_or_empty(F.col("text")).alias("text"), edited.alias("edited_text"))
    rows = with_signatures(with_signatures(rows, "text", "s"), "edited_text", "edited")
    rows = stored(rows.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
                              F.xxhash64("text").alias("text_hash"), "s", "edited", F.xxhash64("s").alias("node")), "spot-versions")
    others = rows.groupBy(F.col("doc_id").alias("other_id")).agg(F.min(F.struct("text_hash", "s")).alias("other"))
    # A small table of classes spares the fingerprints another shuffle.
    classes = bounded_broadcast(settled(rows.sparkSession, lambda: _classes(rows, similarity), "spot-classes"))
    compared = rows.join(others, F.col("next_id").eqNullSafe(F.col("other_id")), "left").join(classes, "node")
    return compared.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("s")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                           likeness(F.col("s"), F.col("edited")).alias("near_edited"), likeness(F.col("s"), F.col("other.s")).alias("near_next"), "class_id")
