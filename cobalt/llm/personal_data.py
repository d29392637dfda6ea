"""Personal data in texts: identifiers by pattern, and terms that give away whom they belong to.

Identifiers (e-mail and IP addresses, payment cards, phone numbers) are protected entities. A term written
next to one of them can reveal it even where the identifier itself is removed. How strongly it does so is
estimated from the whole corpus, in two ways. Of all texts with the term, the share in which it stands beside that
entity; this finds frequent terms that belong to a frequent entity. And the term's information content: a term that
few texts use, as a name, singles out the one whose identifier stands in the same sentence, even if both occur only
once. Terms above either threshold are marked too. Copies of one text count once.

Defined results: NULL and empty texts have no spans; rows equal in id and text get equal results; an empty table
gives no rows. Positions count code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobalt.llm.spans import SPAN, find, in_blocks, let, part
from cobalt.llm.tables import col, read_corpus, stored
from cobalt.llm.words import text_or_empty, total, words
from cobalt.session import bounded_broadcast

KINDS = ("email", "ip", "card", "phone")
# Repetition is possessive, and a match starts where a run of its first characters does or where the last match
# ended: long runs of letters or digits are then read once, not once from each of their characters.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole runs of the wanted length only; texts full of other numbers then have no match.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Texts without this can't hold the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

CONTEXT_CHARS = 40
# A frequent term discloses an entity when it stands beside it in this many different texts, and in this share of all with the term.
MIN_TEXTS = 3
MIN_SHARE = 0.5

# A term in an identifier's sentence discloses it with this share of the information that singles out one text.
MIN_INFORMATION = 0.5
# Between sentences: white space after a closing mark, unless a number may go on behind it, or an empty line. A single
# line break ends none, as names often stand in the line above an address.
SENTENCE_END = r"(?<=[.!?])\s++(?![0-9().-])|(?<=[\u3002\uFF01\uFF1F])|\n[ \t\r]*+\n"

def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 above 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return total(values) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _valid(kind: str) -> Column:
    return F.filter(kind, lambda s: _VALID[kind](s.value))


def identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc, text_hash, the spans of each kind, and ``contexts`` of (entity, beside)."""
    body, none = text_or_empty(col(text)), F.array().cast(f"array<{SPAN}>")
    found = docs.select(col(doc_id).alias("doc"), F.xxhash64(body).alias("text_hash"), body.alias("body"), *[
        F.when(body.rlike(HINTS[k]), find(body, PATTERNS[k])).otherwise(none).alias(k) for k in KINDS])
    found = found.select("doc", "text_hash", "body", *[_valid(k).alias(k) for k in KINDS])
    before = lambda blocks, s: part(blocks, F.greatest(s.start - CONTEXT_CHARS, F.lit(0)), F.least(s.start, F.lit(CONTEXT_CHARS)))
    beside = lambda blocks, s: F.concat_ws(" ", before(blocks, s), part(blocks, s.end, F.lit(CONTEXT_CHARS)))
    every = F.concat(*KINDS)
    contexts = F.when(F.size(every) > 0, let(in_blocks(F.col("body")), lambda blocks: F.transform(every, lambda s: F.struct(
        F.xxhash64(s.value).alias("entity"), beside(blocks, s).alias("beside"))))).otherwise(F.array().cast("array<struct<entity:bigint,beside:string>>"))
    return found.select("doc", "text_hash", *KINDS, contexts.alias("contexts"))


def _terms(text: Column) -> Column:
    """Distinct terms of a text: words without digits, stripped of punctuation, however short."""
    stripped = F.transform(words(text), lambda w: F.regexp_replace(w, r"^\P{L}+|\P{L}+$", ""))
    return F.array_distinct(F.filter(stripped, lambda w: (w != "") & ~w.rlike("[0-9@]")))


def _terms_beside(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """Pairs (text_hash, term) of each text and the terms in the sentences of its identifiers or right beside these."""
    body, hint = text_or_empty(col(text)), "|".join(HINTS.values())
    sentences = docs.where(body.rlike(hint)).select(F.xxhash64(body).alias("text_hash"), F.explode(F.split(body, SENTENCE_END)).alias("sentence"))
    sentences = sentences.where(F.col("sentence").rlike(hint)).select(F.struct("text_hash", "sentence").alias("at"), "sentence")
    held = identifiers(sentences, "at", "sentence").where(F.size("contexts") > 0).select("doc.text_hash", "doc.sentence")
    beside = found.select("text_hash", F.explode("contexts.beside").alias("sentence"))
    return held.unionByName(beside).select("text_hash", F.explode(_terms(F.col("sentence"))).alias("term")).distinct()


def _texts_with(terms: DataFrame, docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """In how many different ``texts`` each of ``terms`` occurs."""
    body = text_or_empty(col(text))
    bodies = docs.select(F.xxhash64(body).alias("text_hash"), body.alias("body"))
    # Only texts that have copies are compared with each other.
    copied = found.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("text_hash")
    copied = bounded_broadcast(stored(copied, "copied-texts"))
    once = bodies.join(copied, "text_hash", "left_anti").unionByName(
        bodies.join(copied, "text_hash", "left_semi").dropDuplicates(["text_hash"]))
    return once.select(F.explode(_terms(F.col("body"))).alias("term")).join(bounded_broadcast(terms), "term", "left_semi").groupBy(
        "term").agg(F.count(F.lit(1)).alias("texts"))


def disclosures(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """Pairs (text_hash, term) where the term reveals an identifier in that text, over the whole corpus."""
    beside = stored(_terms_beside(docs, found, text), "terms-beside")
    candidates = stored(beside.select("term").distinct(), "candidate-terms")
    texts = stored(_texts_with(candidates, docs, found, text), "texts-with-terms")
    n_texts = found.select("text_hash").distinct().count()
    # The information content is ln(n_texts / texts), and that of a single text ln(n_texts).
    informative = texts.where(F.log("texts") <= (1 - MIN_INFORMATION) * math.log(max(n_texts, 1)) + 1e-9).select("term")

    pairs = found.select("text_hash", F.explode("contexts").alias("c")).select(
        "text_hash", "c.entity", F.explode(_terms(F.col("c.beside"))).alias("term"))
    near = pairs.distinct().groupBy("entity", "term").agg(F.count(F.lit(1)).alias("near")).where(F.col("near") >= MIN_TEXTS)
    bound = near.join(texts, "term").where(F.col("near") / F.col("texts") >= MIN_SHARE).select("entity", "term")
    held = found.select("text_hash", F.explode("contexts.entity").alias("entity"))
    return beside.join(informative, "term").select("text_hash", "term").unionByName(
        held.join(bound, "entity").select("text_hash", "term")).distinct()


def sensitive_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc, text_hash, the spans of each kind and those of disclosing ``term``s.

    A term is marked wherever it occurs in a text that holds the entity it reveals.
    """
    found = stored(identifiers(docs, doc_id, text), "identifiers")
    revealing = disclosures(docs, found, text).groupBy("text_hash").agg(F.sort_array(F.collect_set("term"), asc=False).alias("terms"))
    held = found.where(F.size("contexts") > 0).select("doc", "text_hash").distinct()
    per_doc = stored(held.join(revealing, "text_hash"), "revealed")
    keys = per_doc.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash"), "terms")
    body = text_or_empty(col(text))
    marked = docs.join(bounded_broadcast(keys), col(doc_id).eqNullSafe(F.col("__doc")) & (F.xxhash64(body) == F.col("__hash")))
    quoted = F.transform("terms", lambda t: F.regexp_replace(t, r"([^\p{L}])", r"\\$1"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(quoted, "|"), F.lit(r")(?!\p{L})"))
    marked = marked.select("__doc", "__hash", find(body, pattern).alias("term")).dropDuplicates(["__doc", "__hash"])
    return found.join(marked, found.doc.eqNullSafe(marked["__doc"]) & (found.text_hash == marked["__hash"]), "left").select(
        "doc", "text_hash", *KINDS, F.coalesce("term", F.array().cast(f"array<{SPAN}>")).alias("term"))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with identifiers generalised to their kind, as in ``[email]``, and disclosing terms to ``[term]``."""
    spans = sensitive_spans(docs, doc_id, text).dropDuplicates(["doc", "text_hash"])
    label = lambda kind: F.transform(kind, lambda s: F.struct(s.value.alias("value"), F.lit(f"[{kind}]").alias("label")))
    # Longest first, so that no value is cut by a shorter one inside it.
    marks = F.reverse(F.array_sort(F.transform(F.concat(*[label(k) for k in (*KINDS, "term")]), lambda m: F.struct(
        F.length(m.value).alias("n"), m.value.alias("value"), m.label.alias("label")))))
    spans = spans.select(F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash"), marks.alias("__marks"))
    joined = docs.join(spans, col(doc_id).eqNullSafe(F.col("__doc")) & (F.xxhash64(text_or_empty(col(text))) == F.col("__hash")), "left")
    clean = F.when(F.size("__marks") > 0, F.aggregate("__marks", col(text), lambda t, m: F.replace(t, m.value, m.label))).otherwise(col(text))
    return joined.select(*[(clean.alias(c) if c == text else col(c)) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each kind, a digest of the identifiers' places, and all spans as kind:start:end."""
    found = sensitive_spans(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    places = lambda *kinds: F.array_join(F.concat(*[_places(k) for k in kinds]), ",")
    return found.select(F.col("doc").alias("doc_id"), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(places(*KINDS), 256).alias("base_sha256"), places(*KINDS, "term").alias("spans"))


def _places(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s.start, s.end))
