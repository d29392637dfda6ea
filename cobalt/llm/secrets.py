"""Secrets in texts: tokens found by pattern, and a random forest that removes the false ones.

Long tokens are candidates wherever they stand, shorter ones where they are assigned to the name of a credential.

Keys and passwords look like many harmless tokens: numbers, identifiers, paths, long words. A forest trained on
labelled findings tells them apart by length, changes between letters and digits, variety of characters, how much
of the token consists of words that the corpus uses, path separators, and the words beside it, which also tell
digests of files and commits from keys.

Everything runs on DataFrames and Spark's own forest. At most ``MAX_LABELLED`` findings train it.

Defined results: NULL and empty texts have no findings; rows equal in id and text give equal findings; where all
labels are equal, so is every probability; without any label it is 0.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobalt.llm.spans import find, in_blocks, let, part
from cobalt.llm.tables import col, stored
from cobalt.llm.words import text_or_empty, words
from cobalt.session import bounded_broadcast

# An equals sign only pads the end of a token: in ``name=value`` the value stands alone.
_LONG = r"[A-Za-z0-9_/+.-]{16,}+={0,2}|(?:[A-Za-z0-9_/+.-]{14}==|[A-Za-z0-9_/+.-]{15}=)(?![A-Za-z0-9_/+=.\"'-])"
# A value of any length after a credential's name. The first look back is the cheapest and fails at most places.
_SIGN = r"[=:]\s{0,2}[\"']?"
_NAMED = (rf"(?<=[=:\s\"'])(?<={_SIGN})(?<=(?i:token|secret|passw|passphrase|pwd|credential|api.?key|private.?key|access.?key)[A-Za-z0-9_-]{{0,12}}[\"']?\s{{0,2}}{_SIGN})"
          r"[^\s\"'<>,;=:][^\s\"'<>,;]{2,}[^\s\"'<>,;.)}\]]")
CANDIDATE = f"{_LONG}|{_NAMED}"
CONTEXT_CHARS = 32
CREDENTIAL_WORDS = "(?i)(?:token|secret|passw|pwd|credential|auth|bearer|api.?key|private.?key|access.?key)"
# Right before a digest.
DIGEST_WORDS = (r"(?i)(?<![a-z])(?:commit|revision|checksum|digest|hash|md5|sha(?:-?(?:1|256|384|512))?|etag|integrity|fingerprint)"
                r"[\"']?\s*(?:[=:]|is|was|of)?\s*[\"']?$")
MAX_LABELLED = 20_000
TREES, DEPTH = 30, 6
# A word belongs to the dictionary when this many texts use it.
MIN_TEXTS = 5
_PART = "[A-Za-z]{4,}"

FEATURES = ["length", "changes", "digits", "variety", "dictionary", "separators", "assigned", "quoted", "named", "digest"]


def findings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: doc, start, end, value, and the text ``before`` it."""
    body = text_or_empty(col(text))
    spans = docs.where(body.rlike(CANDIDATE)).select(col(doc_id).alias("doc"), body.alias("body"), find(body, CANDIDATE).alias("spans"))
    before = lambda blocks, s: part(blocks, F.greatest(s.start - CONTEXT_CHARS, F.lit(0)), F.least(s.start, F.lit(CONTEXT_CHARS)))
    cut = let(in_blocks(F.col("body")), lambda blocks: F.transform("spans", lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.value.alias("value"), before(blocks, s).alias("before"))))
    return spans.select("doc", F.explode(cut).alias("f")).select("doc", "f.*")


def describe(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """``found`` (a stored table of findings) with the columns in ``FEATURES``.

    The dictionary is the corpus itself: the words inside candidates are counted over all texts.
    """
    v, n = F.col("value"), F.length("value")
    parts = found.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(v), F.lit(_PART), F.lit(0)))).alias("word")).distinct()
    used = docs.select(F.explode(F.array_distinct(F.transform(words(col(text)), lambda w: F.regexp_replace(F.lower(w), "[^a-z]+$", "")))).alias("word"))
    known = used.join(bounded_broadcast(stored(parts, "candidate-words")), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= MIN_TEXTS).select("word")
    covered = found.select("value", F.explode(F.regexp_extract_all(F.lower(v), F.lit(_PART), F.lit(0))).alias("word")).distinct().join(
        known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    share = lambda pattern: F.regexp_count(v, F.lit(pattern)) / n
    return found.join(covered, "value", "left").select(
        *[col(c) for c in found.columns], n.cast("double").alias("length"),
        share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]").alias("changes"), share("[0-9]").alias("digits"),
        (F.size(F.array_distinct(F.split(v, ""))) / n).alias("variety"),
        F.least(F.lit(1.0), F.coalesce(F.col("covered"), F.lit(0)) / n).alias("dictionary"), share("[/.]").alias("separators"),
        F.col("before").rlike("(?:[=:]\\s*[\"']?|(?i:bearer|basic)\\s+)$").cast("double").alias("assigned"),
        F.col("before").rlike("[\"']$").cast("double").alias("quoted"),
        F.col("before").rlike(CREDENTIAL_WORDS).cast("double").alias("named"),
        F.col("before").rlike(DIGEST_WORDS).cast("double").alias("digest"))


def train(labelled: DataFrame, label: str = "label", max_labelled: int = MAX_LABELLED):
    """A forest from described findings with a 0/1 ``label``; a plain number where the labels don't differ.

    Each class gives at most half of ``max_labelled`` rows, drawn by a hash of the value.
    """
    rows = labelled.select(*FEATURES, col(label).cast("double").alias("label"), F.xxhash64("value", "before").alias("h"))
    halves = [rows.where(F.col("label") == y).orderBy("h").limit(max_labelled // 2) for y in (0, 1)]
    drawn = stored(halves[0].unionByName(halves[1]).drop("h"), "labelled-findings")
    labels = [r["label"] for r in drawn.select("label").distinct().collect()]
    if len(labels) < 2:
        return labels[0] if labels else 0.0
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featuresCol="__features")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="__features").transform(drawn))


def score(described: DataFrame, model) -> DataFrame:
    """Described findings with the ``probability`` of being a secret; the features are dropped."""
    if isinstance(model, float):
        return described.withColumn("probability", F.lit(model)).drop(*FEATURES)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="__features").transform(described)
    keep = [c for c in described.columns if c not in FEATURES]
    return model.transform(vectors.select(*keep, "__features")).select(*keep, vector_to_array("probability")[1].alias("probability"))


def find_secrets(docs: DataFrame, examples: DataFrame, evidence: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in ``docs``: doc_id, start, end (code points) and probability, one half at least.

    The forest learns from two kinds of findings: those in ``examples`` (text, label), which have the 0/1 label of their text, and
    those in ``docs``, labelled by ``evidence``, a condition on a described finding.
    """
    own = findings(docs, doc_id, text)
    known = findings(examples, "label", "text").withColumn("known", F.col("doc").cast("int"))
    # Ids keep their type.
    known = known.withColumn("doc", F.lit(None).cast(own.schema["doc"].dataType))
    found = stored(own.withColumn("known", F.lit(None).cast("int")).unionByName(known), "findings")
    described = stored(describe(found, docs, text), "described-findings")
    labelled = described.withColumn("label", F.coalesce("known", evidence.cast("int")))
    scored = score(described.where("known IS NULL"), train(labelled))
    return scored.where("probability >= 0.5").select(F.col("doc").alias("doc_id"), "start", "end", "probability")
