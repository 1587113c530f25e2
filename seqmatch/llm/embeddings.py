"""Near-duplicate embeddings: cosine links found within spherical k-means cells.

Equal vectors count as one with a number of copies.  Each vector is at home in
the cell whose centre is nearest, and a guest in every lower cell where a
vector within the threshold could be at home.  So every linked pair meets in
exactly one cell, and guests are not compared with each other.
Cells are compared by matrix products in blocks of bounded size; a block
returns each vector's number of links and the edges of a spanning forest, not
its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqmatch.llm.components import connected_components, merge_labels
from seqmatch.llm.tables import save

FITTED_VECTORS = 20_000  # at most so many, picked by hash, shape the cells; all are assigned
CELL_VECTORS = 1000  # wanted per cell
MOST_CELLS = 1024
BLOCK_ROWS = 2048


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """``k`` unit centres of the unit vectors ``x``."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large and small numbers in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two blocks of one cell, or within one block."""
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    rows = rows.sort_values("node", ignore_index=True)
    x, copies = _unit(rows["vector"]), rows["copies"].to_numpy()
    own = rows["own"].to_numpy()
    left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
    links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(left), 128):
        some = left[at:at + 128]
        a, b = np.nonzero(x[some] @ x[right].T >= threshold)
        a, b = some[a], right[b]
        if first == second:
            a, b = a[a < b], b[a < b]
        label = merge_labels(label, a, b)
        links += np.bincount(a, copies[b], len(rows)).astype(np.int64) + np.bincount(b, copies[a], len(rows)).astype(np.int64)
    node = rows["node"].to_numpy()
    out = pd.DataFrame({"node": node, "root": node[label], "links": links})
    return out[(out["links"] > 0) | (out["node"] != out["root"])]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.93, cell_vectors: int = CELL_VECTORS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked when their labels are equal and their cosine reaches
    ``threshold``.  ``component_id`` is the smallest id that links reach and
    ``kept`` marks that row.  A vector that is null, zero, or holds nulls or
    numbers that are not finite, or has no label, is linked with nothing.
    """
    v = F.col(vector_col).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(label_col).isNotNull() & v.isNotNull() & ~odd & F.exists(v, lambda x: x != 0)
    key = F.struct(F.xxhash64(label_col, v).alias("a"), F.hash(v, F.col(label_col)).alias("b"))
    rows = vectors.select(F.col(id_col), F.when(F.coalesce(usable, F.lit(False)), key).alias("key"),
                          F.xxhash64(F.col(label_col), F.size(v)).alias("zone"), v.alias("vector"))
    nodes = save(rows.where("key is not null").groupBy("key")
                 .agg(F.first("zone").alias("zone"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
                      F.min(id_col).alias("first_id")).withColumn("node", F.monotonically_increasing_id()), "vectors")

    size = F.size("vector")
    common = nodes.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    centres = np.zeros((1, 1))
    if common:
        fitted = (nodes.where(size == common["size"]).orderBy(F.xxhash64("vector"), "first_id")
                  .limit(FITTED_VECTORS).select("vector").toPandas())
        centres = spherical_kmeans(_unit(fitted["vector"]), min(MOST_CELLS, -(-common["count"] // cell_vectors)))

    # For x and y within the threshold's angle, y nearer to c than to x's centre: x.(centre - c) <= sin(angle) |centre - c|.
    reach = np.sqrt(1 - min(max(threshold, 0), 1) ** 2)

    @F.pandas_udf("array<int>")
    def cells_of(vector: pd.Series) -> pd.Series:
        """The home cell, then those visited; vectors of another length have cell 0."""
        out = [np.zeros(1, np.int32)] * len(vector)
        fits = np.flatnonzero(vector.str.len() == centres.shape[1])
        if len(fits):
            near = _unit(vector.iloc[fits]) @ centres.T
            for i, cosines in zip(fits, near, strict=True):
                home = int(cosines.argmax())
                apart = np.linalg.norm(centres[:home] - centres[home], axis=1)
                guest = np.flatnonzero(cosines[home] - cosines[:home] <= reach * apart + 1e-9)
                out[i] = np.append(home, guest).astype(np.int32)
        return pd.Series(out, dtype=object)

    placed = save(nodes.withColumn("cells", cells_of("vector")), "cells")
    members = placed.select("node", "vector", "copies", "zone", F.posexplode("cells").alias("visit", "cell"))
    blocks = lambda those: F.ceil(F.count_if(those) / block_rows).cast("int")
    crowd = (members.groupBy("zone", "cell").agg(
        F.count("*").alias("n"), blocks(F.col("visit") == 0).alias("homes"), blocks(F.col("visit") > 0).alias("guests"))
        .where("n > 1 and homes > 0").drop("n"))
    # Blocks of guests have negative numbers and meet only those at home.
    at_home, last = F.col("visit") == 0, F.col("homes") - 1
    met = (members.join(crowd, ["zone", "cell"])
           .withColumn("own", F.when(at_home, F.pmod(F.hash("node"), F.col("homes")))
                       .otherwise(-1 - F.pmod(F.hash("node"), F.col("guests"))))
           .withColumn("other", F.explode(F.sequence(F.when(at_home, -F.col("guests")).otherwise(0), last)))
           .select("node", "vector", "copies", "zone", "cell", "own",
                   F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))
    links = save(met.groupBy("zone", "cell", "first", "second").applyInPandas(
        lambda rows: _links(rows, threshold), "node long, root long, links long"), "links")

    joined = connected_components(links.select(F.col("root").alias("a"), F.col("node").alias("b")))
    named = (nodes.select("key", "node", "copies", "first_id").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (named.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(smallest, "component")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    found = rows.select(id_col, "key").join(named, "key", "left")
    component = F.coalesce("component_id", id_col)
    return found.select(id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.col(id_col).eqNullSafe(component).alias("kept"))
