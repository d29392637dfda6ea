"""Main text between menus and imprints that nothing marks as such. All pages are made up."""

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from corpus import SCHEMA

from cobalt.llm import html_text

LONG = ("A long sentence of the main text goes on for a while. " * 3).strip()


def test_plain_menus_and_imprints_go():
    page = ("<body><div><div><a href=a>Home</a></div><div><a href=b>News</a></div><div>Sport</div><div>Log in</div></div>"
            f"<div><h1>Head</h1><p>{LONG}</p><p>Short.</p><ul><li>one item</li><li>two</li></ul><p>{LONG}</p><p>End.</p></div>"
            "<div><div>Imprint</div><div>Privacy</div></div></body>")
    assert html_text.main_text(page).split("\n") == ["Head", LONG, "Short.", "one item", "two", LONG, "End."]


def test_words_in_inline_elements_stay():
    page = 'Read the <a class="share">annual report</a> and <span class="notice">do not</span> touch <b id="ad">it</b>'
    assert html_text.main_text(page) == "Read the annual report and do not touch it"
    assert html_text.main_text(f"<p>{LONG} {page}</p>") == f"{LONG} Read the annual report and do not touch it"


def test_no_pages(spark):
    assert spark.createDataFrame([], SCHEMA).select(html_text.extract(F.col("text"))).count() == 0
