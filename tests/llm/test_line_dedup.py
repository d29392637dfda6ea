"""Removal of repeated passages against a plain statement of its rule. All texts are made up."""

import os
import random
import struct
import sys

import xxhash

sys.path.insert(0, os.path.dirname(__file__))
from corpus import ODD, documents, prose

from cobalt.llm import line_dedup


def line_hash(line):
    return xxhash.xxh64_intdigest(line.encode(), 42)


def rolled(hashes, i):
    first = xxhash.xxh64_intdigest(struct.pack("<Q", hashes[i]), 42)
    return xxhash.xxh64_intdigest(struct.pack("<Q", hashes[i - 1]), first) if i else first


def plain(texts):
    """Texts (distinct, ids in order) without their repeated passages."""
    seen, repeated = {}, []
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        hashes = [line_hash(line) for line in lines]
        chunks = {(i, i + 1) for i, line in enumerate(lines) if len(line) >= line_dedup.MIN_CHARS}
        for cut in range(line_dedup.CUTS):
            at = lambda i: i - 1 if cut % 2 else i + 1
            begins = [i for i in range(len(lines)) if i == 0 or at(i) < len(lines) and not rolled(hashes, at(i)) >> 8 * cut & 1]
            chunks |= {(a, b) for a, b in zip(begins, [*begins[1:], len(lines)]) if b - a > 1 or len(lines[a]) >= line_dedup.MIN_LINE_CHARS}
        gone = set()
        for a, b in sorted(chunks):
            place = seen.setdefault("\n".join(lines[a:b]) if text is not None else None, (doc, a))
            gone |= set(range(a, b)) if place != (doc, a) else set()
        repeated.append(gone)
    result = []
    for text, gone in zip(texts, repeated):
        lines, kept, i = (text or "").split("\n"), [], 0
        while i < len(lines):
            end = i
            while end in gone:
                end += 1
            if sum(map(len, lines[i:end])) < line_dedup.MIN_CHARS:
                kept += lines[i:max(end, i + 1)]
            i = max(end, i + 1)
        result.append(None if text is None else "\n".join(kept))
    return result


def test_equals_plain_rule(spark):
    draw = random.Random(5)
    shared = [prose(100 + k, draw.randrange(20, 150)) for k in range(6)] + [prose(200, 70).replace("\n", " "), "}\n\n}", ""]
    texts = ["\n".join(draw.choice(shared) if draw.random() < 0.5 else prose(1000 * k + j, 30) for j in range(8)) for k in range(40)]
    texts += [ODD[0], ODD[1], ODD[2], ODD[7], ODD[8]]
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    want = plain(texts)
    assert [rows[i] for i in range(len(texts))] == want and sum(a != b for a, b in zip(texts, want)) > 20


def test_code_keeps_its_braces(spark):
    function = "int f{0}(int x) {{\n    if (x > {0}) {{\n        return g{0}(x);\n    }}\n}}\n\n"
    texts = ["#include <stdio.h>\n\n" + "".join(function.format(10 * k + j) for j in range(4)) for k in range(6)]
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(6)] == texts


def test_repeated_and_missing_ids(spark):
    text = prose(1, 200)
    docs = documents(spark, [text, text + "\nend", prose(2, 90)])
    again = docs.unionByName(docs.where("doc_id = 1")).unionByName(docs.where("doc_id = 2").selectExpr("cast(null as long) doc_id", "* except (doc_id)"))
    rows = line_dedup.drop_repeated_passages(again, removed_lines="removed").collect()
    left = lambda doc: [r.text for r in rows if r.doc_id == doc]
    assert len(rows) == 5 and left(None) == [prose(2, 90)] and left(2) == [""]
    assert len(left(1)) == 2 and len(set(left(1))) == 1 and len(left(1)[0]) < 200
