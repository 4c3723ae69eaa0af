"""Ranking kernels: top-k per group and exact, distributed equal-count tiles (NTILE).

``exact_ntiles`` gives the same tiles as ``ntile(n) OVER (ORDER BY metric, id)`` without
ranking the rows.  A tile is bounded by the row at a known rank, its cut point, so only
the ``n - 1`` cut points of each metric are looked for:

1. rows are counted per value of the metric; the values are sorted over many tasks, and the
   sums of their ranges tell the range, and then the value, at each cut;
2. where a cut falls inside a tie, the tied rows are counted by the first characters of
   their ids, beyond the part that all of them share, until the cut is exact.

All counts are aggregates that Spark reduces inside each task.  Each row then gets its
tile by comparing it with the cut points, in the task that reads it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bazaarlytics.sources.sinks import saved

METRIC = DecimalType(38, 2)
STEP_CHARS = 3


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (planned as a window group limit)."""
    rn = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= k).drop("_rn")


def tile_end(tile: Column, total: Column, n: int) -> Column:
    """Rank of the last row of ``tile`` among ``total`` rows: the first ``total % n`` tiles hold one row more."""
    return (tile * F.floor(total / n) + F.least(tile, total % n)).cast("long")


@dataclass(frozen=True)
class Cut:
    """The last row of a tile: ``rank`` among the ``size`` rows whose metric is ``value`` and whose id
    starts with ``prefix`` (its first ``width`` characters)."""

    name: str
    tile: int
    value: Decimal | None
    rank: int
    size: int
    prefix: str = ""
    width: int = 0


def _sort_id(tie: str) -> Column:
    """The id as a string that is never NULL and sorts a NULL id first."""
    return F.coalesce(F.concat(F.lit("+"), F.col(tie)), F.lit(""))


def _value_cuts(rows: DataFrame, n: int) -> list[Cut]:
    """The value at each cut.

    The values are sorted over many tasks.  The rows of each task's range are summed up first, which
    tells the range of each cut, and only these ranges are then counted value by value.
    """
    counts = rows.groupBy("name", "value").agg(F.count("*").alias("size"))
    ordered = saved(counts.orderBy("name", F.asc_nulls_first("value")).withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("name", "part").agg(F.sum("size").alias("size"))
    total = F.sum("size").over(Window.partitionBy("name"))
    upto = F.sum("size").over(Window.partitionBy("name").orderBy("part"))
    ends = parts.select("*", total.alias("total"), upto.alias("upto")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("tile")
    ).withColumn("rank", tile_end(F.col("tile"), F.col("total"), n) - F.col("upto") + F.col("size"))
    inside = F.broadcast(ends.where(F.col("rank").between(1, F.col("size"))).select("name", "part", "tile", "rank"))
    upto = F.sum("size").over(Window.partitionBy("name", "tile").orderBy(F.asc_nulls_first("value")))
    found = ordered.join(inside, ["name", "part"]).withColumn("rank", F.col("rank") - upto + F.col("size"))
    found = found.where(F.col("rank").between(1, F.col("size")))
    return [Cut(**r.asDict()) for r in found.select("name", "tile", "value", "rank", "size").collect()]


def _narrow(rows: DataFrame, cuts: list[Cut]) -> list[Cut]:
    """Lengthen the prefix of each cut so that fewer rows share it.

    Most rows can be tied, so they are compared with the cuts where they are read; only counts of
    prefixes move.
    """
    tied = [
        (F.col("name") == c.name) & F.col("value").eqNullSafe(F.lit(c.value).cast(METRIC)) & (F.substring("id", 1, c.width) == c.prefix)
        for c in cuts
    ]
    ids = [F.when(t, F.col("id")) for t in tied]
    ends = rows.agg(*[F.struct(F.min(i), F.max(i)).alias(str(k)) for k, i in enumerate(ids)]).first()
    widths = [len(os.path.commonprefix(list(e))) + STEP_CHARS for e in ends]
    prefixes = F.array(*[F.struct(F.lit(k).alias("cut"), F.substring(i, 1, w).alias("prefix")) for k, (i, w) in enumerate(zip(ids, widths))])
    counts = rows.select(F.inline(prefixes)).where("prefix IS NOT NULL").groupBy("cut", "prefix").agg(F.count("*").alias("size"))
    rank = F.element_at(F.array(*[F.lit(c.rank) for c in cuts]), F.col("cut") + 1)
    upto = F.sum("size").over(Window.partitionBy("cut").orderBy("prefix"))
    ranked = counts.select("cut", "prefix", "size", (rank - upto + F.col("size")).alias("rank"))
    found = {r["cut"]: r for r in ranked.where(F.col("rank").between(1, F.col("size"))).collect()}
    narrowed = []
    for k, (c, (low, high), width) in enumerate(zip(cuts, ends, widths)):
        r = found[k]
        rank = r["size"] if low == high else r["rank"]
        narrowed.append(replace(c, rank=rank, size=r["size"], prefix=r["prefix"], width=width))
    return narrowed


def exact_ntiles(df: DataFrame, metrics: dict[str, Column], tie: str, n: int) -> DataFrame:
    """Add a column per entry of ``metrics``: the NTILE(n) of each row ordered by that metric ascending
    (NULL first), then by the string column ``tie`` ascending (NULL first).

    Metrics are compared to two decimals.  ``tie`` should be unique per row; rows that equal each
    other in both share a tile.  For a descending order pass the negated metric.  ``df`` is read
    several times, so pass a written table.
    """
    values = F.array(*[F.struct(F.lit(k).alias("name"), m.cast(METRIC).alias("value")) for k, m in metrics.items()])
    rows = df.select(_sort_id(tie).alias("id"), F.inline(values))
    cuts = _value_cuts(rows, n)
    while inside := [c for c in cuts if c.rank < c.size]:
        cuts = [c for c in cuts if c.rank == c.size] + _narrow(rows, inside)

    def tile(name: str) -> Column:
        result = F.lit(1)
        for c in cuts:
            if c.name == name:
                row = F.struct(metrics[name].cast(METRIC), F.substring(_sort_id(tie), 1, c.width))
                last = F.struct(F.lit(c.value).cast(METRIC), F.lit(c.prefix))
                result = result + (row > last).cast("int")
        return result

    return df.select("*", *[tile(name).alias(name) for name in metrics])
