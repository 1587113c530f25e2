"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into
equal blocks.  A slot of the mix takes one block.  The sources own ranges of
slot numbers as long as the blocks they owe, and the van der Corput sequence
(slot numbers with their bits reversed) says when each slot's turn comes, so
every stretch of the mix holds all sources in nearly their final shares.
A source's slots, ranked by their turn, take its blocks in order, and start
over when the stream ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqmatch.llm.tables import row_key, save

BLOCK_WORDS = 256
WORD = r"[^\x20\x09-\x0D]+"
TURNS_PER_PART = 1 << 16  # slots ranked together in one task
ROWS_PER_PART = 50_000  # documents of a source put in order together in one task
SLOTS_PER_CHUNK = 1 << 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: float = 1.5,
                   most_epochs: float = 2) -> DataFrame:
    """Words wanted of each source, from ``(source, source_size)`` rows.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``epochs`` times all words.  No target exceeds ``most_epochs`` times
    its source; what that cuts off is shared again by weight.
    """
    ordered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    known = sizes.withColumn("source_no", ordered).withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights)))
    full = F.col("source_size") * F.lit(float(most_epochs))
    # Sources fill up in the order of full / weight; the level that the others reach is the highest one.
    by_level = Window.orderBy(full / F.col("weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(epochs)) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (known.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(full, F.col("level") * F.col("weight"))).drop("level", "weight"))


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """The schedule: ``(turn, source_no, block, epoch, from_word, to_word)``, one row per slot."""
    size, words = F.col("source_size"), F.round("target").cast("long")
    blocks = lambda n: F.ceil(n / block_words)
    owed = F.when(size > 0, blocks(F.least(words, size)) + blocks(F.greatest(words - size, F.lit(0)))).otherwise(0)
    owners = sources.select("source_no", size, words.alias("words"), owed.alias("owed"))
    owners = owners.withColumn("upto", F.sum("owed").over(Window.orderBy("source_no"))).where("owed > 0")
    owners = owners.withColumn("first", F.col("upto") - F.col("owed"))
    total = owners.agg(F.max("upto")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())

    turn = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    slots = sources.sparkSession.range(total).select(
        "id", turn.alias("turn"), F.floor(F.col("id") / SLOTS_PER_CHUNK).alias("chunk"))
    near = owners.withColumn("chunk", F.explode(F.sequence(
        F.floor(F.col("first") / SLOTS_PER_CHUNK), F.floor((F.col("upto") - 1) / SLOTS_PER_CHUNK))))
    owned = slots.join(near, "chunk").where("id >= first and id < upto")

    # Rank within (source, stretch of turns), after the slots of earlier stretches.
    owned = save(owned.select("turn", "source_no", "source_size", "words",
                              F.floor(F.col("turn") / TURNS_PER_PART).alias("part")), "slots")
    counts = owned.groupBy("source_no", "part").count()
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_no", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("turn")) - 1
    ranked = owned.withColumn("rank", rank).join(counts, ["source_no", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))

    per_epoch = F.ceil(size / block_words)
    start = F.col("block") * block_words
    return (ranked.withColumn("epoch", F.floor(F.col("rank") / per_epoch)).withColumn("block", F.col("rank") % per_epoch)
            .select("turn", "source_no", "block", "epoch", start.alias("from_word"),
                    F.least(start + block_words, size, F.col("words") - F.col("epoch") * size).alias("to_word")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), epochs: float = 1.5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document, and when.

    One row per slot and document that it reaches, and one with null slot
    columns and 0 words for each part of a document that no slot takes: id, ``row`` (see ``row_key``),
    ``entry`` (tells rows of ``docs`` apart), ``size`` in words, its source's
    ``source_size`` and ``target``, and of the slot ``turn``, ``epoch`` (0 for
    the first time round, 1 for the second) and ``words``, the number of the
    document's words in it.  In each epoch the slots cover a document from its
    first word on.  A null text has size 0, and a null source is a source.
    Repeated rows are entries of their own.
    """
    entries = save(docs.select(
        F.col(id_col).alias(id_col), row_key(id_col, text_col).alias("row"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("entry")), "sizes")
    stats = entries.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = save(source_targets(stats, weights, epochs), "sources")
    slots = _slots(sources, block_words)

    known = entries.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    known = known.withColumn("part", F.pmod("row.a", F.ceil(F.col("n_docs") / ROWS_PER_PART)))
    parts = known.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source_no", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("earlier") + F.col("inside")
    placed = (known.withColumn("inside", F.sum("size").over(inside)).join(parts, ["source_no", "part"])
              .withColumn("end", end).withColumn("start", end - F.col("size")))
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words),
                                                   F.floor((F.col("end") - 1) / block_words)))
    pieces = placed.select(id_col, "row", "entry", "size", "source_size", "target", "source_no", "start", "end",
                           F.explode_outer(touched).alias("block"))
    words = F.least("end", "to_word") - F.greatest("start", "from_word")
    return (pieces.join(slots, ["source_no", "block"], "left")
            .select(id_col, "row", "entry", "size", "source_size", "target", "turn", "epoch",
                    F.when(F.col("turn").isNull(), 0).otherwise(F.greatest(words, F.lit(0))).alias("words")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **settings) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: once for each epoch that reaches them.

    Documents stay whole.  One in which its source's target ends is taken if
    the mix takes at least half of its words, and else left out.
    """
    taken = (mix(docs, id_col, text_col, source_col, **settings).where("words > 0")
             .groupBy("row", "entry", "epoch").agg(F.sum("words").alias("_taken"), F.first("size").alias("_size"))
             .where("2 * _taken >= _size").select("row"))
    rows = docs.select(F.struct("*").alias("doc"), row_key(id_col, text_col).alias("row")).dropDuplicates(["row"])
    return rows.join(taken, "row").select("doc.*")
