"""Spelling variants: words that differ from a far more frequent word by one letter.

Words are found through an index of grams whose length varies: a gram is cut
short as soon as few words share it, and goes on while many do.  A dictionary
of the frequent beginnings says which, so where a gram ends depends on nothing
but its own letters, and one changed letter affects only the grams that cover
it.  The largest number of grams over any one letter therefore bounds how many
a near word may lack, and one more of a word's rarest grams always includes a
shared one.  Near words meet under it, at the same place counted from
the start or the end, and are then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmatch.llm.tables import save

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
SHORTEST, LONGEST = 3, 6  # letters in a gram; fewer than any word has, or a near word might share none
END = "$"  # closes a word, and is no letter
SAMPLE_WORDS = 1 << 17  # that the dictionary is made from
FREQUENT = 1 << 13  # a gram is frequent if it begins at more than one in so many words of the sample
HELD_WORDS = 1 << 19  # counted by a task before it passes them on


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: every run of ``letters`` in all texts, with A-Z in lower case, and how often it occurs.

    Runs of fewer than ``min_letters`` are left out.  A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = re.compile(f"[{letters}]{{{min_letters},}}").findall, Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(find((text.as_py() or "").encode().lower().decode()))  # bytes: only A-Z change
                if len(held) >= HELD_WORDS:
                    yield pa.record_batch({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.record_batch({"word": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64())})

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that many words share, and how many of a sample do.

    The sample's bound also bounds the dictionary.  It decides how much work
    the search has, never what is found.
    """
    every = max(1, words.count() // SAMPLE_WORDS)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0)
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.length("word")), lambda at: F.transform(
        F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda size: F.substring(F.concat("word", F.lit(END)), at, size))))
    counts = sample.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    return dict(map(tuple, counts.where(F.col("count") > max(8, SAMPLE_WORDS // FREQUENT)).collect()))


def rare_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Place and letters of the word's rarest grams: one more than a changed letter can affect."""
    spelt, grams, cover = word + END, [], [0] * len(word)
    for at in range(len(word)):
        size = SHORTEST
        while size < LONGEST and at + size < len(spelt) and spelt[at:at + size] in frequent:
            size += 1
        gram = spelt[at:at + size]
        grams.append((frequent.get(gram, 0), gram, at))
        for i in range(at, min(at + size, len(word))):
            cover[i] += 1
    return [(at, gram) for _, gram, at in sorted(grams)[:max(cover) + 1]]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair ``(a, b)`` of distinct ``words`` that differ by one inserted, deleted or replaced letter, once.

    ``words`` has columns ``word`` and ``n``, and words of more than
    ``LONGEST`` letters; ``a_n`` and ``b_n`` are their ``n``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rare_grams(w, frequent.value) for w in batch.column("word").to_pylist()]
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "grams": pa.array(
                [[{"at": at, "gram": gram} for at, gram in f] for f in found],
                pa.list_(pa.struct([("at", pa.int32()), ("gram", pa.string())])))})

    index = save(words.select("word", "n").mapInArrow(grams, "word string, n long, grams array<struct<at:int,gram:string>>"),
                 "word-grams")
    size = F.length("word")
    key = lambda g, size, at: F.xxhash64(g["gram"], size, at)
    met = index.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.transform(
        "grams", lambda g: key(g, size, g["at"]))).alias("key"))
    # A word asks for words of its own length, and for those one longer, with the extra letter after or before the gram.
    asked = index.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.flatten(F.transform(
        "grams", lambda g: F.array(key(g, size, g["at"]), key(g, size + 1, g["at"]), key(g, size + 1, g["at"] + 1))))).alias("key"))
    longer = F.length("b") > F.length("a")
    return (asked.join(met, "key").where((longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .drop("key").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` from word to form ends; forms never lead back."""
    roots = save(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:  # the way that a word has behind it doubles each time
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = save(roots.join(onward, "root", "left"), "word-roots")
        if step.where("next is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent
    of them, the first by code point among equals, if it occurs at
    least ``times`` as often; ``root`` is where forms of forms end, or the
    word itself.  ``words`` holds ``word`` and ``n``; rows of one word add up,
    and a null or too short word is left out.
    """
    words = save(words.where(F.length("word") > LONGEST).groupBy("word").agg(F.sum("n").alias("n")), "words")
    pairs = near_words(words)
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form: Column = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.near"))
    found = save(words.join(best, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
