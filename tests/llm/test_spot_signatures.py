"""Near copies by spot signatures, where many texts are alike. All texts are made up."""

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus import documents, prose

from cobalt.llm import components, spot_signatures


def test_classes_equal_brute_force(spark):
    base = [prose(k, 400, 5000) for k in range(5)]
    texts = base + [b + f" of tail{j} the end{j}" for b in base for j in range(12)] + [base[0][:len(base[0]) // 2], base[1][:-len(base[1]) // 9]]
    docs = documents(spark, texts)
    sets = {r.doc_id: set(r.s) for r in spot_signatures.with_signatures(docs, into="s").collect()}
    root = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in range(10):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.class_id for r in spot_signatures.near_duplicates(docs).collect()} == root


def test_links_grow_with_the_number_of_copies(spark, monkeypatch):
    kept = []
    store = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: kept.append((name, store(df, name))) or kept[-1][1])
    base = prose(7, 300, 5000)
    copies = documents(spark, [f"{base} of the tail{k}" for k in range(400)])
    assert {r.class_id for r in spot_signatures.near_duplicates(copies).collect()} == {0}
    assert sum(table.count() for name, table in kept if "links" in name) < 20 * 400
