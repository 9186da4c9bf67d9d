"""Small tables with odd rows that the tests of the text operators share."""

from __future__ import annotations

import random

# Made up for the tests: texts that are null, empty, blank, repeated, long or in many scripts.
ODD_TEXTS = [None, "", " ", "\n\t ", "word", "one two", "A b C", "a b c", "Ünïcode wörds hier",
             "漢字 かな 한글 😀 ½ ₂", "x" * 3000, "same text twice here", "same text twice here",
             "tab\tand blank wide  double", "It's 12,345.67 <|endoftext|> don't", "\x00\x1f nul"]


def made_up_text(rng: random.Random, n: int) -> str:
    """``n`` words drawn from a small vocabulary, so that phrases repeat by chance."""
    return " ".join(rng.choice(["the", "of", "Sea", "blue", "river", "stone", "été", "12"])
                    for _ in range(n))


def documents(spark, texts, **columns):
    """A table of documents with ids from 0 and an extra column that clashes with inner names."""
    rows = [(k, text, columns.get("lang", ["en"] * len(texts))[k], f"extra {k}")
            for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string")
