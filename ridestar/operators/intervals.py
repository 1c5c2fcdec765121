"""Interval operators: union length and overlapping pairs.

Neither compares all pairs of a group. The union length needs one ordered
pass per (entity, day). Overlapping pairs are found by an equi-join: each
interval is covered by blocks that grow with its length, so even one of a
thousand years needs few, and a later interval is looked up by the blocks
around its start. Exactly one block of the earlier interval is among these, so
no pair is produced twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
#: A block of one level holds so many of the level below.
BLOCK = 16


def covering_blocks(start: Column, end: Column, levels: int) -> Column:
    """Blocks ``(level, block)`` that cover ``[start, end)`` exactly, without overlap.

    Block ``i`` of level ``k`` holds the numbers from ``i * BLOCK ** k`` on, so
    many. At most ``2 * (BLOCK - 1)`` blocks of a level are used.
    """
    def run(first: Column, last: Column) -> Column:
        return F.when(first < last, F.sequence(first, last - 1)).otherwise(F.array().cast("array<bigint>"))

    found = []
    for k in range(levels):
        size = BLOCK ** k
        first, last = F.ceil(start / size).cast("bigint"), F.floor(end / size).cast("bigint")
        inner_first, inner_last = F.ceil(start / (size * BLOCK)).cast("bigint") * BLOCK, F.floor(end / (size * BLOCK)).cast("bigint") * BLOCK
        # What larger blocks take over lies between the two inner bounds.
        own = run(first, last) if k == levels - 1 else F.when(
            inner_first < inner_last, F.concat(run(first, inner_first), run(inner_last, last))).otherwise(run(first, last))
        found.append(F.arrays_zip(F.transform(own, lambda _: F.lit(k)).alias("level"), own.alias("block")))
    return F.concat(*found)


def blocks_around(point: Column, levels: int) -> Column:
    """The block of every level that holds a number."""
    return F.array(*[F.struct(F.lit(k).alias("level"), F.floor(point / BLOCK ** k).cast("bigint").alias("block")) for k in range(levels)])


def union_length(intervals: DataFrame, group: list[str], start: str, end: str) -> DataFrame:
    """Per group: count, total length of the union, and summed length (seconds).

    Sorted by start, an interval adds ``max(0, end - max(start, M))`` where
    ``M`` is the largest end seen before it.
    """
    s, e = F.unix_micros(start), F.unix_micros(end)
    rows = intervals.select(*group, s.alias("_s"), e.alias("_e"))
    w = Window.partitionBy(*group).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.max("_e").over(w)
    added = F.greatest(F.lit(0), F.col("_e") - F.greatest(F.col("_s"), F.coalesce(prev_max, F.col("_s"))))
    return rows.withColumn("_add", added).groupBy(*group).agg(
        F.count(F.lit(1)).alias("intervals"),
        (F.sum("_add") / MICROS).alias("union_seconds"),
        (F.sum(F.col("_e") - F.col("_s")) / MICROS).alias("summed_seconds"),
    )


def overlapping_pairs(intervals: DataFrame, entity: str, item: str, start: str, end: str,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of items of the same entity whose ``[start, end)`` intervals overlap.

    Returns ``entity, item_a, item_b (item_a < item_b), overlap_seconds``.
    """
    size, levels = bucket_seconds * MICROS, 7  # enough for any two timestamps
    base = intervals.select(
        F.col(entity).alias("_ent"), F.col(item).alias("_item"),
        F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e"),
    )
    first = F.floor(F.col("_s") / size)
    a = base.select("*", F.inline(covering_blocks(first, F.greatest(first, F.floor((F.col("_e") - 1) / size)) + 1, levels)))
    b = base.select("*", F.inline(blocks_around(first, levels)))
    a, b = (side.select(*[F.col(c).alias(f"{name}{c}") for c in side.columns]) for side, name in ((a, "a"), (b, "b")))
    earlier = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col("a_item") < F.col("b_item")))
    pairs = a.join(
        b,
        (F.col("a_ent") == F.col("b_ent")) & (F.col("alevel") == F.col("blevel")) & (F.col("ablock") == F.col("bblock"))
        & (F.col("a_item") != F.col("b_item")) & earlier
        & (F.col("a_s") < F.col("b_e")) & (F.col("b_s") < F.col("a_e")),
    )
    return pairs.select(
        F.col("a_ent").alias(entity),
        F.least("a_item", "b_item").alias(f"{item}_a"),
        F.greatest("a_item", "b_item").alias(f"{item}_b"),
        ((F.least(F.col("a_e"), F.col("b_e")) - F.col("b_s")) / MICROS).alias("overlap_seconds"),
    )
