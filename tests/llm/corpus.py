"""Small document tables for the tests. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `odd.name` string, kept int"


def documents(spark, texts, first=0):
    """``texts`` as documents, with extra columns whose names clash with those the operators add."""
    return spark.createDataFrame(
        [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), "x", 7) for i, t in enumerate(texts, first)], SCHEMA)


def prose(seed, n_words, vocabulary=400):
    """Invented prose: function words between made-up content words, in lines of about twelve words."""
    draw = random.Random(seed)
    words = [draw.choice(["the", "of", "is", "and"]) if draw.random() < 0.3 else f"w{'abcdefghij'[draw.randrange(10)]}rd{draw.randrange(vocabulary)}"
             for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n_words, 12))


ODD = [None, "", " \n\t ", "x", "same text here", "same text here", "é ß", "word " * 5000, "\0a\n\0b\nc"]
