"""SimHash near-duplicates: fingerprints of texts that differ in a few bits.

Each fingerprint is embedded as the bit counts of its 32 two-bit segments.
The Manhattan distance of two embeddings never exceeds the Hamming distance
of the fingerprints, so pairs within ``max_bits`` lie close on the grid of
embeddings: when its 32 axes are dealt into ``max_bits + 4`` bands, at least
four bands agree exactly.  Fingerprints therefore meet in the grid cells
spanned by four bands, where the Manhattan bound and then the exact distance
are checked.  Cells are compared in bounded blocks, each of which returns the
edges of a spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmatch.llm.components import connected_components, merge_labels
from seqmatch.llm.tables import save

SHINGLE_BLOCK = 1 << 15  # shingles hashed at a time
AGREEING_BANDS = 4  # more make cells smaller, and a fingerprint's cells more
CELL_BLOCK = 4096  # fingerprints of one cell compared by one task at a time
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLE_BLOCK):
        block = slice(at, at + SHINGLE_BLOCK)
        hashes = np.array([digest(data[a:b], seed) for a, b in zip(starts[block], ends[block], strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * counts > len(starts)).tolist())


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with its fingerprint, as a signed long, in column ``fp``."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn("fp", prints(text_col))


def band_masks(max_bits: int) -> list[int]:
    """Masks of the grid axes (two bits each) that span a cell, as signed longs."""
    n_bands = max_bits + AGREEING_BANDS
    if not 0 <= max_bits <= 32 - AGREEING_BANDS:
        raise ValueError(f"max_bits must lie between 0 and {32 - AGREEING_BANDS}")
    bands = [sum(3 << (2 * axis) for axis in range(k, 32, n_bands)) for k in range(n_bands)]
    masks = [sum(some) for some in combinations(bands, AGREEING_BANDS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(prints: DataFrame, max_bits: int = 4, cell_block: int = CELL_BLOCK) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``max_bits`` of one another.

    ``prints`` holds distinct fingerprints in column ``fp``.  The edges span
    the same components as all close pairs would.
    """
    # Each segment's bits sorted, so a Manhattan distance is the number of bits that differ.
    high = F.shiftrightunsigned("fp", 1).bitwiseAND(F.lit(LOW_BITS))
    low = F.col("fp").bitwiseAND(F.lit(LOW_BITS))
    grid = F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseOR(low))
    masks = F.array(*[F.lit(m) for m in band_masks(max_bits)])
    cells = (prints.select("fp", grid.alias("grid"), F.posexplode(masks).alias("plane", "mask"))
             .select("fp", F.xxhash64("plane", F.col("grid").bitwiseAND(F.col("mask"))).alias("cell")))
    # Only cells with several fingerprints matter; a crowded one is dealt into pairs of blocks.
    crowd = cells.groupBy("cell").count().where("count > 1")
    crowd = crowd.select("cell", F.ceil(F.col("count") / cell_block).cast("int").alias("blocks"))
    # Spark's size estimate ignores that every fingerprint has many cells, so it would broadcast them all.
    met = (cells.hint("merge").join(crowd, "cell")
           .withColumn("own", F.pmod(F.hash("fp"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("fp", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    return (met.repartition("cell").sortWithinPartitions("cell", "fp")
            .mapInArrow(lambda batches: _forest_edges(batches, max_bits), "a long, b long").distinct())


def _forest_edges(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning edges within each run of equal cells; rows come sorted by cell."""
    cell, fp = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cell = np.concatenate([cell, batch.column("cell").to_numpy()])
        fp = np.concatenate([fp, batch.column("fp").to_numpy()])
        whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last run may go on
        if whole:
            yield _run_edges(cell[:whole], fp[:whole], max_bits)
            cell, fp = cell[whole:], fp[whole:]
    if len(cell):
        yield _run_edges(cell, fp, max_bits)


def _run_edges(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> pa.RecordBatch:
    bits = fp.view(np.uint64)
    high, low = (bits >> np.uint64(1)) & np.uint64(LOW_BITS), bits & np.uint64(LOW_BITS)
    grid = ((high & low) << np.uint64(1)) | high | low
    label = np.arange(len(fp))
    left = np.flatnonzero(cell[1:] == cell[:-1])
    step = 1
    while len(left):  # rows whose run has a row `step` places on
        right = left + step
        near = np.bitwise_count(grid[left] ^ grid[right]) <= max_bits  # Manhattan distance on the grid
        a, b = left[near], right[near]
        close = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        label = merge_labels(label, a[close], b[close])
        step += 1
        left = left[left + step < len(fp)]
        left = left[cell[left] == cell[left + step]]
    linked = np.flatnonzero(label != np.arange(len(fp)))
    return pa.record_batch({"a": fp[label[linked]], "b": fp[linked]})


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                       max_bits: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: id, ``fp``, ``component`` (its smallest fingerprint) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits, and ``component_id`` is the smallest id that links
    reach.  Null and empty texts have fingerprint 0 and are linked like any
    other; a row without an id belongs to a component but never names it.
    ``keep`` lists further columns of ``docs`` to carry along.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), *keep)
    prints = save(with_fingerprints(rows, "_text", shingle_words).drop("_text"), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    joined = connected_components(link_fingerprints(nodes.select("fp"), max_bits))
    named = nodes.join(joined.withColumnRenamed("node", "fp"), "fp", "left")
    named = named.withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("fp", "component", "component_id"), "fp")
