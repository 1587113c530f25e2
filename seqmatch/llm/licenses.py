"""License scans: where texts carry a licence phrase or most of a licence notice.

Diagonal voting in DataFrame operations.  Every pair of neighbouring words is
joined to the places where it stands in the templates.  Matches of one
template at the same offset lie on one diagonal; a diagonal's votes are the
template places it covers.  A phrase stands where its diagonal is covered
wholly.  Notices may have words added or lost, which shifts the diagonal, so
neighbouring diagonals are merged before the covered share is judged.  Some
licences differ in a word or two; where their notices overlap, the best
covered one stands.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqmatch.llm.tables import alphanumeric_words, row_key, word_rows

# Phrases that must stand word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences and paragraphs of well-known licence notices, which may differ in some words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors "
    "or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
    "otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed": "bsd",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you should have received a copy of the gnu lesser general public license along with this library": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and distribute this software for any purpose with or without fee": "isc",
    "this work is licensed under a creative commons attribution international license": "cc-by",
}

MERGED_SHIFT = 3  # diagonals at most this far apart may be one notice
NOTICE_SHARE = 0.7  # of a notice's word pairs


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every pair of neighbouring words in the templates, with its place and its template."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            words = re.findall("[a-z0-9]+", text)
            if len(words) < 2:
                raise ValueError(f"a template needs two words or more: {text!r}")
            rows += [(text, label, exact, len(words) - 1, at, *pair)
                     for at, pair in enumerate(zip(words, words[1:], strict=False))]
    schema = "template string, label string, exact boolean, pairs int, at int, t0 string, t1 string"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("t0", "t1"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``spans`` and ``score``.

    ``spans`` lists ``(start, end, label, exact, share)`` for each place of a
    phrase and each notice found, with words counted from 0 and ``share`` the
    part of the template's word pairs that is there.  ``score`` is the best
    share, 0 without spans.  Null and empty texts have none, and repeated rows
    have the same ones.
    """
    templates = template_pairs(docs.sparkSession, PHRASES if phrases is None else phrases,
                               NOTICES if notices is None else notices)
    pairs = word_rows(docs, 2, id_col, text_col).where("w1 is not null").withColumn("pair", F.xxhash64("w0", "w1"))
    # The templates are constants of this module or the caller's few texts.
    votes = pairs.join(F.broadcast(templates), "pair").where("w0 = t0 and w1 = t1")
    diagonals = (votes.groupBy("row", "template", "label", "exact", "pairs", (F.col("pos") - F.col("at")).alias("shift"))
                 .agg(F.collect_set("at").alias("seen"), F.min("pos").alias("first"), F.max("pos").alias("last")))

    along = Window.partitionBy("row", "template").orderBy("shift")
    apart = F.when(F.col("exact") | (F.col("shift") - F.lag("shift").over(along) > MERGED_SHIFT), 1).otherwise(0)
    merged = (diagonals.withColumn("apart", apart).withColumn("notice", F.sum("apart").over(along))
              .groupBy("row", "template", "label", "exact", "pairs", "notice")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("n_seen"),
                   F.min("first").alias("start"), (F.max("last") + 2).alias("end")))
    share = F.col("n_seen") / F.col("pairs")
    whole = F.when(F.col("exact"), share == 1).otherwise(
        (share >= NOTICE_SHARE) & (F.col("end") - F.col("start") <= F.col("pairs") + 1 + 2 * MERGED_SHIFT))
    spans = (merged.where(whole).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "label", "exact", share.alias("share")))).alias("spans")))
    # A span goes if another licence's notice covers more of itself at the same place.
    better = lambda s, t: (~s["exact"] & ~t["exact"] & (s["label"] != t["label"]) & (t["share"] > s["share"])
                           & (t["start"] < s["end"]) & (s["start"] < t["end"]))
    spans = spans.withColumn("spans", F.filter("spans", lambda s: ~F.exists("spans", lambda t: better(s, t))))
    rows = docs.select(F.col(id_col), row_key(id_col, text_col).alias("row"),
                       F.size(alphanumeric_words(F.col(text_col))).alias("n_words"))
    return rows.join(spans, "row", "left").select(
        id_col, "n_words", F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"))
