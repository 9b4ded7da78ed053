"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, bucket string, _text string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts: dict):
    """A documents table with extra columns whose names the operators also use inside."""
    rows = [(i, t, "en", "s", len(t or ""), "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, a repeated row and a null id."""
    long = " ".join(words(1, 40_000))
    texts = [None, "", " \n\t ", "one", long, long, "x" * 5_000, "é ñ 日本    z", "a\n\nb\r\n", " ".join(words(2, 80))]
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None, None, None, None)], SCHEMA)
