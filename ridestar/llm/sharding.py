"""Reproducible shuffle of a table into shards by a keyed permutation.

Rows are numbered in a fixed order; a Feistel network permutes the numbers, and
the permuted number gives shard and slot. Where any row goes can therefore be
computed from its number, the number of rows and the seed, without the data.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestar.llm.tables import read_table, saved

ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A permutation of 0 .. n-1 that ``seed`` picks, applied to ``numbers``.

    The network permutes the smallest power of four that holds ``n``. A result
    of ``n`` or more is permuted again until it falls below (cycle walking),
    which keeps the whole a permutation.
    """
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    left = np.arange(len(out))
    while len(left):
        x = out[left]
        a, b = x >> half, x & low
        for key in keys:
            mixed = (b + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            a, b = b, a ^ ((mixed >> np.uint64(32)) & low)
        out[left] = (a << half) | b
        left = left[out[left] >= n]
    return out.astype(np.int64)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """The same rows and columns with ``shard`` and ``slot``.

    Shard sizes differ by one row at most, and the slots of a shard count from
    0 without gaps. Rows are numbered by id (nulls first), then by content, so
    a table gives the same shards however it is stored; rows that are equal in
    all columns can stand for one another. Columns named ``shard`` or ``slot``
    are replaced. All columns travel with the rows: pass only those needed.
    """
    spark = rows.sparkSession
    # The last key spreads rows that are equal in all columns over several ranges.
    keyed = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"),
        F.xxhash64(*[c for c, kind in rows.dtypes if c not in ("shard", "slot") and "map<" not in kind]).alias("content"),
        F.monotonically_increasing_id().alias("scanned"))
    order = ["id", "content", "scanned"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = saved(keyed.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select("row"))
    placed = ordered.withColumn("part", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    # One number for each partition reaches the driver and comes back.
    counts = sorted(placed.groupBy("part").count().collect())
    n = sum(c for _, c in counts)
    starts = [(part, start) for (part, _), start in zip(counts, accumulate((c for _, c in counts), initial=0))]
    first = spark.createDataFrame(starts, "part int, first long")

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), n, seed))

    return (placed.join(F.broadcast(first), "part")
            .withColumn("position", position(F.col("first") + F.col("place")))
            .select("row.*", (F.col("position") % shards).cast("int").alias("shard"),
                    F.floor(F.col("position") / shards).cast("long").alias("slot")))


def sharded_table(spark: SparkSession, source_dir: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with its size and its text's checksum.

    The size counts the text's UTF-8 bytes (none for a null text) and 16 more
    for the record. Shards hold equal numbers of rows; another number of
    shards deals all rows anew, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return shard_rows(docs, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
