"""Benchmark decontamination: find every place where a document repeats a benchmark item.

A prefix-filtered join in DataFrame operations.  Items are cut into windows
of consecutive words.  A window occurs only where all its word shingles do,
so its rarest shingle in the corpus is the whole prefix that has to be joined;
one with a shingle that the corpus lacks is left out at once.  Joined
positions must leave room for the window in the document, and the words
themselves are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqmatch.llm.tables import alphanumeric_words, row_key, save, word_rows

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
BROADCAST_SHINGLES = 1_000_000  # up to here, 8 bytes each, a join sends the item shingles to every task


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                 window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(item_id, window, width)``: every run of ``window_words`` item words, space-joined.

    An item with fewer words is one window; one without words has none.
    """
    words = items.select(F.col(id_col).alias("item_id"), alphanumeric_words(F.col(text_col)).alias("words"))
    width = F.least(F.size("words"), F.lit(window_words))
    return (words.where(F.size("words") > 0).withColumn("width", width)
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)))
            .select("item_id", F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("window"), "width")
            .distinct())


def _candidates(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row, places)``: where in each document a window may stand, by its rarest shingle."""
    distinct = windows.select("window", "width").distinct().withColumn("words", F.split("window", " "))
    gram_width = F.least("width", F.lit(SHINGLE_WORDS))
    shingles = (distinct.withColumn("gram_width", gram_width)
                .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("width") - F.col("gram_width"))))
                .withColumn("gram", F.slice("words", F.col("offset") + 1, F.col("gram_width")))
                .select("window", "width", "offset", "gram_width",
                        F.xxhash64(*[F.get("gram", F.lit(k)) for k in range(SHINGLE_WORDS)]).alias("gram")))
    shingles = save(shingles, "item-shingles")
    grams = shingles.select("gram").distinct()
    if grams.count() <= BROADCAST_SHINGLES:
        grams = F.broadcast(grams)
    widths = [r[0] for r in shingles.select("gram_width").distinct().collect()]  # SHINGLE_WORDS values at most
    found = word_rows(docs, SHINGLE_WORDS, id_col, text_col)
    hashes = [F.when(F.col(f"w{n - 1}").isNotNull(), F.xxhash64(*[f"w{k}" for k in range(n)])) for n in sorted(widths)]
    if len(hashes) == 1:
        found = found.select("row", "n_words", "pos", hashes[0].alias("gram"))
    else:
        found = found.select("row", "n_words", "pos", F.explode(F.array(*hashes)).alias("gram"))
    matches = save(found.join(grams, "gram"), "shingle-matches")

    counted = shingles.join(matches.groupBy("gram").count(), "gram", "left")
    rarest = (counted.groupBy("window", "width")
              .agg(F.min(F.coalesce("count", F.lit(0))).alias("least"),
                   F.min(F.struct("count", "gram", "offset")).alias("prefix"))
              .where("least > 0").select("window", "width", "prefix.gram", "prefix.offset"))
    start = F.col("pos") - F.col("offset")
    return (matches.join(rarest, "gram").where((start >= 0) & (start + F.col("width") <= F.col("n_words")))
            .groupBy("row").agg(F.collect_set(F.struct(start.alias("start"), "width", "window")).alias("places")))


def mark_leaks(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, n_words, leaks)`` for each row of ``docs``.

    ``doc`` is the row itself; ``leaks`` lists the places ``(start, width,
    window)`` where a window's words stand in the text.  Null and empty texts
    have none, and rows that repeat get equal results.
    """
    places = _candidates(docs, windows, id_col, text_col)
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row"))
    words = alphanumeric_words(F.col(f"doc.{text_col}"))
    stands = lambda p: F.array_join(F.slice(words, p["start"] + 1, p["width"]), " ") == p["window"]
    leaks = F.when(F.col("places").isNotNull(), F.filter("places", stands))
    return rows.join(places, "row", "left").select("doc", F.size(words).alias("n_words"), leaks.alias("leaks"))


def words_hit(leaks: str | Column) -> Column:
    """How many words lie inside any of the places, each counted once."""
    spans = F.array_sort(F.transform(leaks, lambda p: F.struct(p["start"], (p["start"] + p["width"]).alias("end"))))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    add = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("n"),
        F.greatest(acc["upto"], s["end"]).alias("upto"))
    return F.coalesce(F.aggregate(spans, nothing, add, lambda acc: acc["n"]), F.lit(0))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit`` (words inside a window's occurrence) and sorted ``item_ids``.

    An item without an id still hits words but is not listed.
    """
    windows = save(item_windows(items, item_id_col, item_text_col), "item-windows")
    marked = save(mark_leaks(docs.select(id_col, text_col), windows, id_col, text_col).select(
        F.col(f"doc.{id_col}").alias(id_col), row_key(f"doc.{id_col}", f"doc.{text_col}").alias("row"), "n_words",
        words_hit("leaks").alias("n_hit"), F.array_distinct(F.col("leaks.window")).alias("windows")), "leaks")
    owners = (marked.select("row", F.explode("windows").alias("window")).join(windows, "window")
              .groupBy("row").agg(F.collect_set("item_id").alias("ids")))
    ids = F.array_sort(F.transform(F.coalesce("ids", F.array()), lambda i: i.cast("string")))
    return marked.join(owners, "row", "left").select(id_col, "n_words", "n_hit", ids.alias("item_ids"))
