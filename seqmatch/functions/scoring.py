"""Scoring expressions: percent difference, percent similarity, edit distance.

``pct_diff = 100.0 * distance / max_len`` as an unrounded double, 0 when both
sequences are empty, and ``pct_sim = 100 - pct_diff``.  Both are plain Spark
expressions (JVM side, code-generated).  Edit distance is available three
ways:

* :func:`levenshtein` - Spark's built-in, cell-by-cell;
* :func:`edit_distance` - an Arrow UDF over two string columns, exact and
  bit-parallel (see :mod:`seqmatch.functions.distance`);
* :func:`panel_distances` - an Arrow UDF scoring one column against a small,
  fixed list of references, returning one distance per reference.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqmatch.functions import distance as _dist


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def max_len(a: Column | str, b: Column | str) -> Column:
    """Longer of two string lengths; null when either string is null."""
    la, lb = F.length(_col(a)).cast("long"), F.length(_col(b)).cast("long")
    return F.when(la.isNull() | lb.isNull(), F.lit(None).cast("long")).otherwise(F.greatest(la, lb))


def pct_diff(distance: Column | str, length: Column | str) -> Column:
    """``100.0 * distance / length`` as a double, 0 for length 0, null for null input."""
    d, n = _col(distance).cast("double"), _col(length).cast("double")
    return F.when(n == 0, F.lit(0.0)).otherwise(F.lit(100.0) * d / n)


def pct_sim(distance: Column | str, length: Column | str) -> Column:
    """``100 - pct_diff``: 100 for identical sequences."""
    return F.lit(100.0) - pct_diff(distance, length)


def levenshtein(a: Column | str, b: Column | str, threshold: int | None = None) -> Column:
    """Spark's built-in unit-cost edit distance, as a long.

    With ``threshold`` the built-in returns -1 once the distance exceeds it.
    """
    a, b = _col(a), _col(b)
    if threshold is None:
        return F.levenshtein(a, b).cast("long")
    return F.levenshtein(a, b, threshold).cast("long")


def _once(udf):
    """Keep Catalyst from copying an expensive UDF into inferred or pushed filters.

    The result is deterministic; the flag only stops the optimizer from
    evaluating the UDF twice, e.g. once for a filter it infers from an
    ``explode`` below a repartition and once above it.
    """
    return udf.asNondeterministic()


@F.arrow_udf(T.LongType())
def _edit_distance(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(_dist.pairwise_distances(a.to_pylist(), b.to_pylist()), type=pa.int64())


edit_distance = _once(_edit_distance)
edit_distance.__doc__ = "Exact unit-cost edit distance of two string columns, counted in characters."


# Characters per gram and words of the sketches that :func:`gram_parities` makes.  The wide one tells texts apart at more edits.
SMALL_SKETCH, WIDE_SKETCH = (_dist.PART_GRAM, 4), (5, 16)


def gram_parities(text: Column | str, kind: tuple[int, int] = SMALL_SKETCH) -> Column:
    """A sketch of a text that is not null; see :func:`may_be_near`."""
    gram, words = kind
    names = [f"w{k}" for k in range(words)]

    @F.arrow_udf(T.StructType([T.StructField(k, T.LongType()) for k in names]))
    def _gram_parities(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in _dist.gram_parities(texts.to_pylist(), gram, words).T], names)

    return _once(_gram_parities)(_col(text))


def may_be_near(a: Column | str, b: Column | str, most: Column | int, kind: tuple[int, int] = SMALL_SKETCH) -> Column:
    """False only for sketches of one kind, of texts that are more than ``most`` edits apart."""
    a, b = _col(a), _col(b)
    gram, words = kind
    differ = sum((F.bit_count(a[f"w{k}"].bitwiseXOR(b[f"w{k}"])) for k in range(words)), F.lit(0))
    return differ <= 2 * gram * F.lit(most)


@F.arrow_udf(T.LongType())
def _near_distance(a: pa.Array, b: pa.Array, most: pa.Array) -> pa.Array:
    rows = zip(a.to_pylist(), b.to_pylist(), most.to_pylist(), strict=True)
    return pa.array([None if x is None or y is None else _dist.near_distance(x, y, k) for x, y, k in rows], type=pa.int64())


def near_distance(a: Column | str, b: Column | str, most: Column | int) -> Column:
    """Edit distance of two texts if it is at most ``most``, else -1; null when either text is null.

    Spark's ``levenshtein`` with a limit still walks along one text for every character of the other.
    """
    return _once(_near_distance)(_col(a), _col(b), F.lit(most))


def panel_distances(sequence: Column | str, refs: Sequence[str]) -> Column:
    """``array<long>``: distance of ``sequence`` to each of ``refs``, in order.

    ``refs`` travel with the task closure, so callers bound their size (see
    :func:`seqmatch.operators.panel.collect_panel`).  A null sequence gives a
    null array.
    """
    refs = list(refs)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def _panel_distances(seqs: pa.Array) -> pa.Array:
        return pa.array(_dist.distance_matrix(seqs.to_pylist(), refs), type=pa.list_(pa.int64()))

    return _once(_panel_distances)(_col(sequence))


def weighted_panel_costs(sequence: Column | str, refs: Sequence[str], ins: int, dele: int,
                         sub: int) -> Column:
    """``array<long>``: least cost of turning each reference into ``sequence``."""
    refs = list(refs)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def _weighted(seqs: pa.Array) -> pa.Array:
        return pa.array(_dist.weighted_matrix(seqs.to_pylist(), refs, ins, dele, sub),
                        type=pa.list_(pa.int64()))

    return _once(_weighted)(_col(sequence))


def panel_costs_by_row(sequence: Column | str, ins: Column | str, dele: Column | str, sub: Column | str,
                       refs: Sequence[str]) -> Column:
    """As :func:`weighted_panel_costs`, with costs that each row names for itself."""
    refs = list(refs)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def _weighted(seqs: pa.Array, *costs: pa.Array) -> pa.Array:
        rows = zip(seqs.to_pylist(), *[c.to_pylist() for c in costs], strict=True)
        return pa.array([_dist.weighted_matrix([s], refs, *triple)[0] for s, *triple in rows], type=pa.list_(pa.int64()))

    return _once(_weighted)(_col(sequence), _col(ins), _col(dele), _col(sub))


# SQL bodies of the session functions; null for null input, 0 for two empty sequences.
PCT_DIFF_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION pct_diff(distance BIGINT, max_len BIGINT) "
    "RETURNS DOUBLE RETURN CASE WHEN distance IS NULL OR max_len IS NULL THEN NULL WHEN max_len = 0 THEN CAST(0 AS DOUBLE) "
    "ELSE CAST(100 AS DOUBLE) * distance / max_len END"
)
PCT_SIM_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION pct_sim(distance BIGINT, max_len BIGINT) "
    "RETURNS DOUBLE RETURN CAST(100 AS DOUBLE) - pct_diff(distance, max_len)"
)


def register_functions(spark: SparkSession) -> None:
    """Register ``pct_diff``, ``pct_sim`` and ``edit_distance`` for SQL in this session."""
    spark.sql(PCT_DIFF_SQL)
    spark.sql(PCT_SIM_SQL)
    spark.udf.register("edit_distance", edit_distance)


def best_panel_match(sequence: Column | str, refs: Sequence[str], slack: float = 0.0) -> Column:
    """``struct<member:int, distance:long>``: the best of ``refs``, or one within ``slack`` percent of it."""
    refs = list(refs)
    out_type = T.StructType([T.StructField("member", T.IntegerType()), T.StructField("distance", T.LongType())])

    @F.arrow_udf(out_type)
    def _best(seqs: pa.Array) -> pa.Array:
        found = _dist.best_match(seqs.to_pylist(), refs, slack)
        return pa.array([None if f is None else {"member": f[0], "distance": f[1]} for f in found],
                        type=pa.struct([("member", pa.int32()), ("distance", pa.int64())]))

    return _once(_best)(_col(sequence))


def nearest_panel_part(sequence: Column | str, refs: Sequence[str]) -> Column:
    """``struct<member:int, distance:long, start:int, length:int>``: the part nearest to one whole of ``refs``.

    See :func:`seqmatch.functions.distance.nearest_parts`.
    """
    refs = list(refs)
    names = ("member", "distance", "start", "length")
    kind = pa.struct(list(zip(names, (pa.int32(), pa.int64(), pa.int32(), pa.int32()), strict=True)))

    @F.arrow_udf("struct<member:int,distance:bigint,start:int,length:int>")
    def _part(seqs: pa.Array) -> pa.Array:
        found = _dist.nearest_parts(seqs.to_pylist(), refs)
        return pa.array([f and dict(zip(names, f, strict=True)) for f in found], type=kind)

    return _once(_part)(_col(sequence))
