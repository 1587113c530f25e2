"""What is current among deliveries that keep coming, kept up by the changes alone.

Deliveries of one file supersede one another, and files whose names lead to the
same record ids compete for them.  All of these share a *family*, so each
family's current rows can be settled on their own: streaming state holds its
files' latest deliveries, and every trigger sends out only what changed - the
rows that no longer count, with sign -1, and those that do now, with sign 1.

Results are then kept up from those changes.  Sums add them (:class:`Tally`).
A minimum holds a few of the lowest rows per key, so that one can be taken
back; only if all are gone does it look at the other rows again
(:class:`Lowest`).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seqmatch.sources.files import file_stem


def family(path: Column | str) -> Column:
    """What files have in common that can hold records of the same ids: the stem without ``#1``, ``#2``, ..."""
    return F.regexp_replace(file_stem(path), r"(#[0-9]+)+$", "")


def current_rows(files: dict[str, list]) -> list[str]:
    """Rows that count, of a family's files ``{path: [arrival, [[record id, row], ...]]}``.

    An id's record is that of the later arrival, then of the larger path.  A
    row without an id stands for a file without records, and always counts.
    """
    best: dict[tuple, tuple] = {}
    for path, (arrival, rows) in files.items():
        for record, row in rows:
            key = (0, path) if record is None else (1, record)
            best[key] = max(best.get(key, (arrival, path, row)), (arrival, path, row))
    return sorted(row for _, _, row in best.values())


def settle(files: dict[str, list], deliveries: Iterator[tuple[str, int, str | None, str]]) -> None:
    """Take ``(path, arrival, record id, row)`` into ``files``; older deliveries and repeats change nothing."""
    arrived: dict[tuple[str, int], dict] = {}
    for path, arrival, record, row in deliveries:
        arrived.setdefault((path, arrival), {})[record] = row
    for (path, arrival), rows in arrived.items():
        if path not in files or arrival > files[path][0]:
            files[path] = [arrival, list(rows.items())]


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    files: dict[str, Any] = json.loads(state.get[0]) if state.exists else {}
    before = current_rows(files)
    settle(files, ((path, int(arrival), record, row) for frame in frames for path, arrival, record, row in zip(
        frame["file_path"], frame["arrival"], frame["record"].where(frame["record"].notna(), None), frame["row"], strict=True)))
    after = current_rows(files)
    if after != before:
        state.update((json.dumps(files),))
        yield pd.DataFrame({"family": key[0], "sign": [-1] * len(before) + [1] * len(after), "row": before + after})


def current_changes(rows: DataFrame) -> DataFrame:
    """Changes of the current rows of a stream: ``family``, ``sign`` and the columns of ``rows``.

    ``rows`` has ``file_path, arrived_at, seq_id`` and what else results need.
    """
    packed = rows.select(family("file_path").alias("family"), "file_path", F.unix_micros("arrived_at").alias("arrival"),
                         F.col("seq_id").alias("record"), F.to_json(F.struct(
                             *[F.unix_micros(c).alias(c) if t == "timestamp" else c for c, t in rows.dtypes])).alias("row"))
    changes = packed.groupBy("family").applyInPandasWithState(
        _changes, "family string, sign int, row string", "files string", "update", GroupStateTimeout.NoTimeout)
    schema = ", ".join(f"`{c}` {'bigint' if t == 'timestamp' else t}" for c, t in rows.dtypes)
    read = changes.select("family", "sign", F.from_json("row", schema).alias("r"))
    return read.select("family", "sign", *[
        F.timestamp_micros(F.col("r")[c]).alias(c) if t == "timestamp" else F.col("r")[c].alias(c) for c, t in rows.dtypes])


def current_of(log: DataFrame) -> DataFrame:
    """The rows that count now, from a log of changes with the number of its ``batch``."""
    last = log.groupBy(F.col("family").alias("_family")).agg(F.max("batch").alias("_batch"))
    return log.where("sign = 1").join(last, (F.col("family") == F.col("_family")) & (F.col("batch") == F.col("_batch")), "left_semi")


class Tally:
    """Running number of rows, and sums of ``sums``, per key.

    ``rows`` turns changes into ``key``, ``sign`` and the summed columns.
    """

    def __init__(self, rows: Callable[[DataFrame], DataFrame], sums: tuple[str, ...] = ()):
        self.rows, self.sums = rows, sums

    def step(self, before: DataFrame | None, changes: DataFrame, current: Callable[[], DataFrame]) -> DataFrame:
        new = self.rows(changes).select("key", F.col("sign").cast("long").alias("n"),
                                        *[(F.col("sign") * F.col(c)).alias(c) for c in self.sums])
        both = new if before is None else before.unionByName(new)
        return both.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", *self.sums)]).where("n > 0")


class Lowest:
    """The lowest items per key, of which the first is the minimum.

    ``rows`` turns changes into ``key``, ``sign`` and the struct ``item``.  Of
    more than ``held`` items of a key only the lowest stay, and ``bound`` is
    the last of them: a later item above it can't count while any is left.
    """

    def __init__(self, rows: Callable[[DataFrame], DataFrame], held: int = 64):
        self.rows, self.held = rows, held

    def _lowest(self, rows: DataFrame) -> DataFrame:
        """One more than ``held``, to tell whether any are left out."""
        place = F.row_number().over(Window.partitionBy("key").orderBy("item"))
        return (rows.select("key", "item").withColumn("place", place).where(F.col("place") <= self.held + 1)
                .groupBy("key").agg(F.sort_array(F.collect_list("item")).alias("items")))

    def _cut(self, items: Column, bound: Column) -> list[Column]:
        return [F.slice(items, 1, self.held).alias("items"),
                F.when(F.size(items) > self.held, F.get(items, F.lit(self.held - 1))).otherwise(bound).alias("bound")]

    def step(self, before: DataFrame | None, changes: DataFrame, current: Callable[[], DataFrame]) -> DataFrame:
        net = self.rows(changes).groupBy("key", "item").agg(F.sum("sign").alias("sign"))
        added = self._lowest(net.where("sign > 0"))
        if before is None:
            return added.select("key", *self._cut(F.col("items"), F.lit(None)))
        held = before.select("key", F.explode("items").alias("item"))
        gone = (net.where("sign < 0").join(held, ["key", "item"], "left_semi").groupBy("key")
                .agg(F.collect_list("item").alias("gone")))
        met = (before.join(added.withColumnRenamed("items", "added"), "key", "full").join(gone, "key", "left"))
        none = F.array().cast(before.schema["items"].dataType)
        left = F.array_except(F.coalesce("items", none), F.coalesce("gone", none))
        fits = F.filter(F.coalesce("added", none), lambda i: F.col("bound").isNull() | (i <= F.col("bound")))
        after = met.select("key", F.array_sort(F.concat(left, fits)).alias("items"), "bound").select(
            "key", *self._cut(F.col("items"), F.col("bound")))
        emptied = after.where((F.size("items") == 0) & F.col("bound").isNotNull()).select("key")
        if emptied.isEmpty():
            return after.where(F.size("items") > 0)
        again = self._lowest(self.rows(current()).join(emptied, "key", "left_semi"))
        return after.where(F.size("items") > 0).unionByName(again.select("key", *self._cut(F.col("items"), F.lit(None))))
