"""Line deduplication across sites: drop boilerplate that many sites share.

Each repeated line gets a HyperLogLog sketch of the sites it appears on;
sketches merge while they are aggregated, so a very common line costs no more
than a rare one.  Lines whose estimate is near the threshold are counted
exactly.  Only one row for each line and site takes part in that, and the
documents with a common line are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmatch.llm.tables import row_key, save

SKETCH_BITS = 10
LINE_PARTS = 32  # documents that share a line are joined in so many parts
ESTIMATE_ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # four standard errors


def _line_hash(line):
    """Hash of a line without the white space around it; null for an empty one."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines found on ``min_sites`` sites or more, from ``(line, site)`` rows."""
    sites = save(lines.groupBy("line", "site").count(), "line-sites")  # combines before the shuffle
    repeated = sites.groupBy("line").agg(F.sum("count").alias("count")).where(F.col("count") >= min_sites).select("line")
    spread = save(sites.join(repeated, "line").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")), "line-spread")
    margin = min_sites * ESTIMATE_ERROR + 1
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (sites.join(near, "line").where("site is not null")
             .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("line"))
    return exact.union(spread.where(F.col("sites") > min_sites + margin).select("line"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                      min_sites: int = 5) -> DataFrame:
    """Each document without the lines that ``min_sites`` sites or more share.

    Returns id, text, ``n_lines`` and ``n_removed``.  Lines are compared
    without surrounding white space, and empty ones stay.  A null site
    counts as none; a null text stays null and has no lines.  Repeated rows
    stay, each without the shared lines.
    """
    text = F.col(text_col)
    lines = save(docs.select(row_key(id_col, text_col).alias("row"), F.col(site_col).cast("string").alias("site"),
                             F.explode(F.split(text, "\n")).alias("line"))
                 .select("row", "site", _line_hash(F.col("line")).alias("line")).where("line is not null"), "lines")
    shared = save(shared_lines(lines, min_sites), "shared-lines")
    parts = shared.select("line", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))).alias("part"))
    dealt = lines.select("row", "line", F.pmod("row.b", F.lit(LINE_PARTS)).alias("part"))
    found = dealt.join(parts, ["line", "part"]).groupBy("row").agg(F.collect_set("line").alias("shared"))
    rows = docs.select(F.col(id_col), text.alias("_text"), row_key(id_col, text_col).alias("row")).join(found, "row", "left")
    parts = F.split("_text", "\n")
    kept = F.filter(parts, lambda line: ~F.coalesce(F.array_contains("shared", _line_hash(line)), F.lit(False)))
    clean = F.when(F.col("shared").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.coalesce(F.size(parts), F.lit(0))
    n_lines = F.when(F.col("_text").isNull(), 0).otherwise(n_lines)
    removed = F.when(F.col("shared").isNull(), 0).otherwise(F.size(parts) - F.size(kept))
    return rows.select(id_col, clean.alias(text_col), n_lines.alias("n_lines"), removed.alias("n_removed"))
