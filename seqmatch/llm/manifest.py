"""A Merkle tree over the rows of a dataset, so that any row can be verified on its own.

Rows form one tree per group, and the groups' roots form the tree of the whole
dataset.  A row's place in its group is the number of smaller ids there, which
bitmaps tell without sorting rows: every group has one 64-bit word per 64 ids
that occur, merged from all tasks, and a directory counts the bits before each
word, page by page.  Digests then meet by place, 16 to a run, level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqmatch.llm.tables import save

FAN_OUT_BITS = 4  # 16 nodes to a run
PAGE_BITS = 16  # nodes that the directory counts in one window


def record_digest(*values: Column | str) -> Column:
    """SHA-256, in hex, of the values one after another: ``-`` for null, else bytes, a colon and the text."""
    text = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def _digest(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _counted_before(nodes: DataFrame, bits: int) -> DataFrame:
    """``nodes`` (``group, known, node, n``) with the sum of ``n`` over the smaller nodes of the group.

    ``bits`` is how many bits ``node`` has.  No window holds more than a page.
    """
    smaller = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if bits <= PAGE_BITS:
        return nodes.withColumn("before", smaller(Window.partitionBy("group").orderBy("known", "node")))
    paged = nodes.withColumn("page", F.shiftright("node", PAGE_BITS))
    pages = paged.groupBy("group", "known", F.col("page").alias("node")).agg(F.sum("n").alias("n"))
    pages = _counted_before(pages, bits - PAGE_BITS).select(
        "group", "known", F.col("node").alias("page"), F.col("before").alias("earlier"))
    inside = smaller(Window.partitionBy("group", "known", "page").orderBy("node"))
    return (paged.withColumn("before", inside).join(pages, ["group", "known", "page"])
            .withColumn("before", F.col("before") + F.col("earlier")).drop("page", "earlier"))


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` (``group, known, key``) with ``place``: how many distinct smaller ``(known, key)`` the group has."""
    word, bit = F.shiftright("key", 6), F.col("key").bitwiseAND(63).cast("int")
    shifted = lambda bits: F.call_function("shiftleft", F.lit(bits).cast("long"), bit)
    keyed = rows.withColumn("node", word)
    bitmap = save(keyed.groupBy("group", "known", "node").agg(F.bit_or(shifted(1)).alias("bits"))
                  .withColumn("n", F.bit_count("bits").cast("long")), "bitmaps")
    ranks = _counted_before(bitmap, 58)
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1))))
    return (keyed.join(ranks, ["group", "known", "node"]).withColumn("place", F.col("before") + lower)
            .drop("node", "bits", "n", "before"))


def _tree(nodes: DataFrame) -> DataFrame:
    """The lowest runs of the trees over ``nodes`` (``group, place, digest``, ``leaves``), one tree per group.

    Gives ``group, run``, the run's ``kids`` in order, the ``root``, and the
    ``path`` from the kids to it: the runs on the way, and at which slot of
    each the lower one hangs.
    """
    up = lambda place: F.shiftright(place, FAN_OUT_BITS).alias("run")
    runs = nodes.groupBy("group", up("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "leaves"))).alias("kids"))
    runs = save(runs.withColumn("nodes", F.col("kids.digest")), "tree-runs")
    sizes = runs.groupBy("group").agg(F.sum(F.size("nodes")).alias("n"))
    levels = [runs.join(sizes, "group")]
    widest = sizes.agg(F.max("n")).first()[0] or 0
    while widest > 1 << FAN_OUT_BITS:
        widest = -(-widest >> FAN_OUT_BITS)
        # A group ends where one run holds all its nodes.
        above = levels[-1].where(F.col("n") > 1 << FAN_OUT_BITS).groupBy("group", up("run")).agg(
            F.sort_array(F.collect_list(F.struct("run", _digest(F.col("nodes")).alias("digest"))))["digest"].alias("nodes"),
            F.ceil(F.max("n") / (1 << FAN_OUT_BITS)).alias("n"))
        levels.append(save(above, "tree-runs"))
    found = None
    for level in reversed(levels):
        lone = F.col("n") == 1  # a tree of one node has no run above it
        own = F.when(~lone, F.array(F.struct(F.lit(0).cast("long").alias("slot"), "nodes"))).otherwise(F.array())
        level = level.withColumn("top", F.when(lone, F.get("nodes", F.lit(0))).otherwise(_digest(F.col("nodes"))))
        if found is None:
            found = level.withColumns({"root": F.col("top"), "path": own})
            continue
        higher = found.select("group", F.col("run").alias("_run"), F.col("root").alias("_root"), F.col("path").alias("_path"))
        hung = F.transform("_path", lambda step, i: F.when(i == 0, F.struct(
            F.col("run").bitwiseAND((1 << FAN_OUT_BITS) - 1).alias("slot"), step["nodes"].alias("nodes"))).otherwise(step))
        found = (level.withColumn("_run", F.shiftright("run", FAN_OUT_BITS)).join(higher, ["group", "_run"], "left")
                 .withColumns({"root": F.coalesce("_root", "top"), "path": F.coalesce(F.concat(own, hung), own)}))
    return found.select("group", "run", "kids", "root", "path")


def _hung(path: Column, place: Column) -> Column:
    """``path`` of a run as the path of its kid at ``place``."""
    slot = place.bitwiseAND((1 << FAN_OUT_BITS) - 1)
    return F.transform(path, lambda step, i: F.when(i == 0, F.struct(slot.alias("slot"), step["nodes"].alias("nodes"))).otherwise(step))


def manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "source",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row: id, ``keep``, ``leaf``, ``subroot`` of its group, ``root`` of all, and its ``path``.

    Leaves ascend by id within a group.  While a tree has several nodes, every
    16 consecutive ones become their digest; a lone leaf is its tree's root.
    Groups follow by code point, null first, and their roots make the root in
    the same way.  Each step of ``path`` holds a run of nodes and the slot of
    the row's own; see :func:`folded` and :func:`siblings`.

    Rows of equal id and leaf are one leaf.  Different rows that share an id
    in a group make one node, the digest of their leaves in order; they meet
    in one task.  Rows without an id come first, ordered by their leaves.
    """
    key = F.coalesce(F.col("id").cast("long"), F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"))
    order = F.coalesce(F.concat(F.lit("1"), F.col("group").cast("string")), F.lit("0"))
    leaves = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf.alias("leaf"), F.struct(
        F.lit(0).alias("none"), *keep).alias("kept"))
    leaves = save(leaves.withColumns({"group": order, "known": F.col("id").isNotNull(), "key": key}), "leaves")
    placed = save(with_places(leaves), "placed-leaves")

    leaf_sets = placed.groupBy("group", "place").agg(F.sort_array(F.collect_set("leaf")).alias("leaves"))
    one = F.size("leaves") == 1
    trees = save(_tree(leaf_sets.withColumn("digest", F.when(one, F.get("leaves", F.lit(0))).otherwise(
        _digest(F.col("leaves"))))), "trees")

    # Number the groups in order, however many there are.
    roots = trees.groupBy("group").agg(F.first("root").alias("digest")).repartitionByRange("group")
    roots = save(roots.sortWithinPartitions("group").withColumn("at", F.monotonically_increasing_id()), "group-roots")
    part = F.shiftright("at", 33)
    parts = roots.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    parts = parts.withColumn("shift", F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first"))
    numbered = roots.withColumn("part", part).join(parts.select("part", "shift"), "part").select(
        F.lit("").alias("group"), F.col("group").alias("of"), (F.col("at") + F.col("shift")).alias("place"), "digest",
        F.array("digest").alias("leaves"))
    whole = _tree(numbered).select("run", F.col("root").alias("whole"), F.col("path").alias("rest"))
    tops = numbered.withColumn("run", F.shiftright("place", FAN_OUT_BITS)).join(whole, "run").select(
        F.col("of").alias("group"), "whole", _hung(F.col("rest"), F.col("place")).alias("rest"))

    run = F.shiftright("place", FAN_OUT_BITS)
    found = placed.withColumn("run", run).join(trees.join(tops, "group"), ["group", "run"])
    same = F.get("kids", F.col("place").bitwiseAND((1 << FAN_OUT_BITS) - 1).cast("int"))["leaves"]
    shared = F.when(F.size(same) > 1, F.array(F.struct((F.array_position(same, F.col("leaf")) - 1).alias("slot"), same.alias("nodes"))))
    path = F.concat(F.coalesce(shared, F.array()), _hung(F.col("path"), F.col("place")), "rest")
    return found.select(F.col("id").alias(id_col), *[F.col("kept")[k].alias(k) for k in keep], "leaf",
                        F.col("root").alias("subroot"), F.col("whole").alias("root"), path.alias("path"))


def folded(path: Column | str, leaf: Column | str) -> Column:
    """The root that ``leaf`` gives along ``path``: that of the manifest, if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(
        F.array_join(F.slice(step["nodes"], 1, step["slot"].cast("int")), ""), node,
        F.array_join(F.slice(step["nodes"], step["slot"].cast("int") + 2, F.size(step["nodes"])), "")), 256))


def siblings(path: Column | str) -> Column:
    """The digests beside a row's own along ``path``, lowest level first, left to right."""
    return F.flatten(F.transform(path, lambda step: F.concat(
        F.slice(step["nodes"], 1, step["slot"].cast("int")),
        F.slice(step["nodes"], step["slot"].cast("int") + 2, F.size(step["nodes"])))))
