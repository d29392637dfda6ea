"""Names of a few letters beside identifiers. All names and addresses are made up."""

import os
import sys

sys.path.insert(0, os.path.dirname(__file__))
from corpus import documents, prose

from cobalt.llm.personal_data import sanitise


def test_short_names_are_marked(spark):
    usual = [f"Write to us at the office {prose(k, 30, 50)}" for k in range(60)]
    texts = usual + ["Write to Ann at q7@mail.test", "\u674e at the office: +44 20 7946 0958"]
    clean = {r.doc_id: r.text for r in sanitise(documents(spark, texts)).collect()}
    assert clean[60] == "Write to [term] at [email]"
    assert clean[61] == "[term] at the office: [phone]"
    assert [clean[k] for k in range(60)] == usual
