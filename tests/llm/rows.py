"""Small made-up tables for the corpus operator tests."""

import random

WORDS = "river stone amber window garden silver morning paper candle bridge orchard lantern meadow copper winter".split()

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """``n`` random words, always the same for a seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "."]) for _ in range(n))


def documents(spark, rows, schema: str = DOCS):
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return spark.createDataFrame(
        [(r[0], r[1], "en", r[2] if len(r) > 2 else "s0", len(r[1]) if r[1] else None) for r in rows], schema)


def odd_documents(spark):
    """Null ids, texts and sources, an empty and a long text, and repeated rows and ids."""
    long_text = prose(1, 60_000)
    return documents(spark, [
        (1, None, None), (2, "", "s0"), (3, " \n\t ", "s1"), (4, long_text, "s0"), (4, long_text, "s0"),
        (4, prose(2, 40), "s1"), (None, prose(3, 40), "s0"), (None, None, None), (5, "word", "s0"),
        (6, prose(2, 40), "s2"), (7, "Ünïcode ÉTÉ été", "s2"), (8, "\x00\x01|||", "s2")])
