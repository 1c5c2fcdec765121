"""Stratified sampling with exact per-stratum sizes, without ordering a whole stratum.

Every row gets a pseudo-random number ``u`` in [0, 1) from a seeded hash of
its id, so selection is independent of every other column. A stratum of n
rows keeps its ``round(fraction x n)`` rows of smallest ``u``. To find them
without sorting a (possibly huge) stratum in one task, ``u`` is cut into
fine buckets; per-stratum bucket counts (a small table) locate the bucket
holding the cut-off, and only that one bucket is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)


def uniform_from(id_col: str, seed: int) -> F.Column:
    """Deterministic pseudo-uniform value in [0, 1) from an id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(2 ** 53)).cast("double") / TWO_53


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fraction: float,
                      seed: int = 17, buckets: int = 1_000_000) -> DataFrame:
    """Keep ``round(fraction x n)`` rows per stratum, each row equally likely.

    Adds ``sample_weight = n / k``. ``id_col`` must be unique.
    """
    rows = df.withColumn("_u", uniform_from(id_col, seed)).withColumn(
        "_b", F.floor(F.col("_u") * buckets))
    sizes = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.round(F.col("_n") * fraction).cast("long"))
    hist = rows.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.withColumnRenamed(stratum, "_stratum")
    hist = hist.withColumn("_cum", F.sum("_c").over(upto))
    # NULL is a stratum of its own, so strata are matched NULL-safely.
    hist = hist.join(sizes, hist[stratum].eqNullSafe(sizes["_stratum"])).drop("_stratum")
    # The cut-off bucket: the first whose running count reaches k.
    cut = hist.where(F.col("_cum") >= F.col("_k")).groupBy(stratum).agg(
        F.min_by(F.struct("_b", (F.col("_k") - F.col("_cum") + F.col("_c")).alias("_take")), F.col("_b")).alias("_cut"),
        F.first("_n").alias("_n"), F.first("_k").alias("_k"),
    ).where(F.col("_k") > 0)
    cut = cut.select(stratum, "_n", "_k", F.col("_cut._b").alias("_cut_b"), F.col("_cut._take").alias("_take"))
    cut = cut.withColumnRenamed(stratum, "_stratum")
    marked = rows.join(cut, rows[stratum].eqNullSafe(cut["_stratum"])).drop("_stratum")
    below = marked.where(F.col("_b") < F.col("_cut_b"))
    at = marked.where(F.col("_b") == F.col("_cut_b"))
    in_bucket = Window.partitionBy(stratum, "_b").orderBy("_u", id_col)
    at = at.withColumn("_r", F.row_number().over(in_bucket)).where(F.col("_r") <= F.col("_take")).drop("_r")
    picked = below.unionByName(at)
    return picked.withColumn("sample_weight", F.col("_n") / F.col("_k")).drop(
        "_u", "_b", "_n", "_k", "_cut_b", "_take")
