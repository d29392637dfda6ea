"""Very long and unusual texts end no job and stall none. All addresses and numbers are made up."""

import os
import re
import sys
import time
import zlib

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus import ODD, documents

from cobalt.llm import packing, personal_data, secrets
from cobalt.llm.spans import find


def test_a_million_spaces_are_packed(spark):
    from tokenizers import Tokenizer

    texts = [" " * 1_000_000, "\n" * 1_000_000 + "end", "word"]
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {}
    for r in sorted(packing.pack(documents(spark, texts), with_ids=True).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got.setdefault(r.doc_id, []).extend(r.ids)
    assert got == {i: [*exact.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_places_of_matches(spark):
    texts = [*ODD, "a1é22 333", "1", "12" * 700, "x" + " 7 é" * 500]
    rows = documents(spark, texts).select("doc_id", find(F.coalesce("text", F.lit("")), "[0-9]+").alias("s")).collect()
    assert {r.doc_id: [tuple(s) for s in r.s] for r in rows} == {
        i: [(*m.span(), m[0]) for m in re.finditer("[0-9]+", t or "")] for i, t in enumerate(texts)}


def test_texts_full_of_numbers_and_addresses(spark):
    numbers = ",".join(str(k) for k in range(200_000))
    addresses = " ".join(f"user{k}@mail{k}.example" for k in range(20_000))
    cards = " ; ".join("4539 1488 0343 6467" for _ in range(5_000))
    docs = documents(spark, [numbers, addresses, cards])
    begin = time.time()
    rows = {r.doc: r for r in personal_data.identifiers(docs).collect()}
    assert [len(rows[0].card), len(rows[1].email), len(rows[2].card)] == [0, 20_000, 5_000]
    assert rows[1].email[-1].value == "user19999@mail19999.example" and rows[1].email[-1].end == len(addresses)
    keys = " ".join(f"token=abcdefghij{k:010d}" for k in range(20_000))
    found = secrets.findings(documents(spark, [keys, numbers])).where("doc = 0").orderBy("start").collect()
    assert len(found) == 20_000 and all(f.before.endswith("token=") and keys[f.start:f.end] == f.value for f in found)
    assert time.time() - begin < 60


def test_cards_and_phones_equal_plain_patterns(spark):
    texts = ["4539 1488 0343 6467", "x4539148803436467y 12", "1 4539148803436467", "4539-1488-0343-6467-1", "4539  1488034364674539148803436467",
             "+1 (555) 010-9999, +49 30 1234567.8 +1 2", "4539148803436467 - 4539148803436467 4", "+123456789012345678 +12345678"]
    rows = {r.doc: r for r in personal_data.identifiers(documents(spark, texts)).collect()}

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for i, text in enumerate(texts):
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert ([(s.start, s.end) for s in rows[i].card], [(s.start, s.end) for s in rows[i].phone]) == (cards, phones), text
