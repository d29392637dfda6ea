"""Each corpus operator against a plain statement of its rule, on small made-up texts, odd rows included."""

import hashlib
import os
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus import ODD, SCHEMA, documents, prose

from cobalt.llm import grading, html_text, line_dedup, mixing, packing, personal_data, quality_rules, secrets, simhash, spot_signatures
from cobalt.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_match_plain_counts(spark):
    texts = [*ODD, prose(1, 300), "a b c d a b c\na b c d a b c\nx", "$$ ## a|b <c>"]
    got = {r.doc_id: r.measures for r in quality_rules.measure(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), repr((text or "")[:40])


def test_quality_rules_drop_junk_and_keep_prose(spark):
    good, junk = [prose(k, 200, 5000) for k in range(60)], [prose(99, 200).replace(" ", "%%% "), "a b c " * 80, None, "short"]
    docs = documents(spark, good + junk)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_repeated_passage_stays_once(spark):
    shared = prose(5, 240)
    texts = [prose(k, 60) + "\n" + shared + "\n" + prose(k + 50, 60) for k in range(4)] + ODD
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    assert rows[0] == texts[0] and [rows[i] for i in range(4, 10)] == texts[4:10]
    lines = shared.split("\n")
    for k in (1, 2, 3):
        own = rows[k].split("\n")
        assert sum(line in own for line in lines) <= 5  # only lines at the passage's edges may stay
        assert all(line in own for line in (prose(k, 60) + "\n" + prose(k + 50, 60)).split("\n")[:3])


def test_repeated_long_lines_between_unrelated_lines(spark):
    own = lambda k: prose(k, 24)
    shared = [prose(1000 + k, 60).replace("\n", " ") for k in range(40)]
    texts = [f"{own(k + 100 * copy)}\n{line}\n{own(k + 100 * copy + 50)}" for copy in (1, 3) for k, line in enumerate(shared)]
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(documents(spark, texts)).collect()}
    for k, line in enumerate(shared):
        assert rows[k] == texts[k] and rows[k + 40] == texts[k + 40].replace(line + "\n", "")


def test_simhash_groups_equal_brute_force(spark):
    base = prose(3, 600)
    texts = [*ODD, base, base.replace("the", "The"), base + " tail", *[base.replace(f"rd{k}\n", "\n") for k in range(12)], prose(4, 300)]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: r.fp & (2**64 - 1) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in rows} == root
    assert prints[1] == prints[0] == prints[2] == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mixing_meets_marginals(spark):
    cells = spark.createDataFrame([("a", "x", "0", 900), ("a", "y", "0", 100), ("b", "x", "0", 50), ("b", "y", "0", 150)],
                                  "source string, lang string, topic string, tokens long")
    raked = mixing.rake(cells, {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.6, "y": 0.4}, "topic": 1.0}).toPandas()
    assert raked.groupby("source").raked.sum().to_numpy() == pytest.approx([600, 600], rel=0.02)
    assert raked.groupby("lang").raked.sum().to_numpy() == pytest.approx([720, 480], rel=0.02)
    docs = documents(spark, [*ODD, *[prose(k, 80) for k in range(200)]])
    drawn = mixing.mix_to_targets(docs, keep_tokens=0.5)
    assert drawn.columns == docs.columns and 60 < drawn.count() < 150
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(r.doc_id for r in mixing.mix_to_targets(docs, keep_tokens=0.5).collect())


@pytest.mark.parametrize("low, n", [(1, 3000), (400, 3000), (2048, 5), (1, 0)])
def test_packing_plan_is_gapless_and_tight(low, n):
    counts = Counter(np.random.default_rng(1).integers(low, 2049, n).tolist())
    used, placed = Counter(), Counter()
    for run in packing.plan(counts).sort_values("offset").itertuples():
        for k in range(run.n):
            assert used[run.sequence + k] == run.offset
            used[run.sequence + k] += run.length
        placed[run.length] += run.n
    assert placed == counts and max(used.values(), default=0) <= 2048
    best, gaps = 0, []  # best-fit decreasing, document by document
    for length in sorted(counts.elements(), reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting) if fitting else 2048
        gaps.remove(gap) if fitting else None
        best += not fitting
        gaps.append(gap - length)
    assert len(used) <= best * 1.005 + 1


def test_packed_tokens_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, prose(1, 3000), "<|endoftext|>", "the mark <|endoftext|> ends\n<|endoftext|><|endoftext|> a text <|endoftext"]
    packed = packing.pack(documents(spark, texts), with_ids=True)
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got[r.doc_id] += r.ids
    assert got == {i: [*exact.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert packing.token_sequences(packed).agg(F.sum(F.size("ids"))).first()[0] == sum(map(len, got.values()))


def test_main_text_of_pages():
    page = ("<html><head><title>t</title><script>a('</p>')</script></head><body><nav><a>Home</a></nav>{}<footer>&copy; me</footer></body></html>")
    article = "<h1>Head</h1><p>One &amp; <b>two</b>\n three.<div class=ad>buy</div><p>" + "long text " * 20 + "</p><p>End.</p>"
    want = "Head\nOne & two three.\n" + ("long text " * 20).strip() + "\nEnd."
    assert html_text.main_text(page.format(f"<article>{article}</article>")) == want
    assert html_text.main_text(page.format(f"<div>{article}</div><div id='comments'><p>{'nice ' * 40}</p></div>")) == want
    assert [html_text.main_text(p) for p in (None, "", "<p>", "a < b")] == ["", "", "", "a < b"]


def test_main_text_outside_marked_teasers():
    paragraphs = ["A long sentence of the main text goes on for a while. " * 4] * 4
    teaser = "<article><h3>Other news</h3><p>" + "A teaser says a little about something else. " * 2 + "</p></article>"
    page = f"<body>{teaser}<div>" + "".join(f"<p>{p}</p>" for p in paragraphs) + f"</div>{teaser * 3}</body>"
    assert html_text.main_text(page) == "\n".join(p.strip() for p in paragraphs)


def test_main_text_under_names_of_furniture():
    long = "A sentence of the text goes on for a while. " * 4
    page = (f'<body><div class="has-sidebar"><article><div class="article-header"><h1>Head</h1></div><p>{long}</p>'
            f'<section id="related-work"><h2 id="social-impact">Impact</h2><p>{long}</p></section><div class="notice"><p>{long}</p></div>'
            '<div class="related"><a href="x">Other news of the day</a></div><div class="share">Share</div></article></div></body>')
    assert html_text.main_text(page) == "\n".join(["Head", long.strip(), "Impact", long.strip(), long.strip()])


def test_identifiers_and_disclosing_terms(spark):
    # Addresses, numbers and names are made up for the test.
    texts = [f"{prose(k, 30)} Zorblatt wrote from zb@mail.example now" for k in range(4)] + [
        "call +1 (555) 010-9999 or 10.0.0.1 not 10.0.0.999", "é card 4539 1488 0343 6467 bad 4539148803436468", *ODD]
    docs = documents(spark, texts)
    rows = {r.doc: r for r in personal_data.sensitive_spans(docs).collect()}
    assert [s.value for s in rows[4].phone + rows[4].ip] == ["+1 (555) 010-9999", "10.0.0.1"]
    assert [(s.start, s.end) for s in rows[5].card] == [(7, 26)]
    assert all("Zorblatt" in [s.value for s in rows[k].term] for k in range(4))
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "Zorblatt" not in clean[0] and "[email]" in clean[0] and clean[6] is None


def test_names_disclose_identifiers_seen_once(spark):
    # Names and addresses are made up for the test.
    texts = [f"The plan stands. {prose(k, 40)}" for k in range(60)]
    texts[3] += " Quillfeather, who kept the books of the harbour for many years and wrote to us with the plan, is at qf@mail.example now."
    texts[4] += "\n\nYours, Ottoline Brackwater\nob@mail.example"
    texts[5] += " Farrowby wrote no address with the plan."
    rows = {r.doc: {s.value for s in r.term} for r in personal_data.sensitive_spans(documents(spark, texts)).collect()}
    assert "Quillfeather" in rows[3] and {"Ottoline", "Brackwater"} <= rows[4]
    assert "plan" not in rows[3] and not any(rows[k] for k in rows if k not in (3, 4))


def test_identifiers_equal_plain_patterns(spark):
    # Made-up addresses that touch, overlap or almost match, and long runs without white space.
    texts = ["a@b.c_d@e.f,g@h i@j.k@l.m", "1.2.3.4.5.6.7.8 x1.2.3.4 999.1.1.1 1.2.3", "a" * 300_000 + " @", "1" * 300_000 + ".1 @b.c"]
    rows = personal_data.identifiers(documents(spark, texts)).collect()
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for r in rows[:2]:
        assert [(s.start, s.end) for s in r.email] == [m.span() for m in re.finditer(email, texts[r.doc])]
        assert [s.value for s in r.ip] == [m[0] for m in re.finditer(ip, texts[r.doc]) if max(map(int, m[0].split("."))) < 256]
    assert [(r.email, r.ip) for r in rows[2:]] == [([], []), ([], [])]


def test_disclosing_terms_may_hold_any_character(spark):
    # The name and address are made up.
    docs = documents(spark, [f"{prose(k, 30)} Zorb(latt*[x wrote from zb@mail.example now" for k in range(4)])
    assert all([s.value for s in r.term if "(" in s.value] == ["Zorb(latt*[x"] for r in personal_data.sensitive_spans(docs).collect())


def test_spot_signature_classes(spark):
    base = prose(8, 900, 5000)
    texts = [base, base + " tail of the wardens", prose(9, 900, 5000), *ODD]
    rows = {r.doc_id: r.class_id for r in spot_signatures.near_duplicates(documents(spark, texts)).collect()}
    assert rows[0] == rows[1] == 0 and rows[2] == 2 and rows[3] == rows[4] == rows[5] == 3 and rows[7] == rows[8]


def test_grades_on_held_out_texts(spark):
    bad = ["vilewort", "grubscum"]
    texts = [prose(k, 120, 3000) + (f" {bad[k % 2]} and {bad[k % 2]}" if k % 4 == 0 else "") for k in range(600)]
    docs = documents(spark, texts).withColumn("grade", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1))
    model = grading.train(docs.where("doc_id < 400"))
    held = grading.grade(docs.where("doc_id >= 400"), model, 1).toPandas()
    assert (held["kept_"] == (held["grade"] == 1)).mean() > 0.95
    assert grading.grade(documents(spark, ODD), model, 1).count() == len(ODD)
    assert grading.train(docs.limit(0)) is None


def test_forest_tells_secrets_from_long_words(spark):
    # The keys are digests of small numbers.
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    texts = [f'the token = "{key(k)}" of supercalifragilistic{"ab"[k % 2]} and 1234567890123456{k}' for k in range(80)] + ODD
    docs = documents(spark, texts)
    described = secrets.describe(secrets.findings(docs).cache(), docs).withColumn("label", (F.length("value") == 40).cast("int"))
    model = secrets.train(described.where("doc < 40"))
    held = secrets.score(described.where("doc >= 40"), model).toPandas()
    assert ((held.probability > 0.5) == (held.label == 1)).mean() > 0.95


@pytest.mark.parametrize("run", [
    quality_rules.keep_good, line_dedup.drop_repeated_passages, simhash.keep_one_of_each, mixing.mix_to_targets, packing.pack,
    personal_data.sanitise, spot_signatures.near_duplicates])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
