"""Version history of entity attributes (slowly changing dimension, type 2).

Rows are observations ``(key, effective_ts, attributes...)``. Per key, in
time order, an observation opens a new version when it is the first or when
a tracked attribute differs (NULL-safely) from the observation before it.
Untracked attributes change in place: a version shows the values of its last
observation. ``__START_AT`` is the version's first time and ``__END_AT`` the
next version's start (NULL for the open version).

Skew: a single key (a corporate account, say) can hold a large share of all
observations. Nothing here processes one key in one task. Observations are
cut into (key, time chunk) pieces; each piece is ordered on its own, and
only one summary row per piece crosses the pieces to carry the previous
state forward and the next change backward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Length of a time chunk: the unit of work of one window partition per key.
DEFAULT_CHUNK_SECONDS = 3600


def scd2_history(observations: DataFrame, key: str, tracked: list[str],
                 untracked: list[str], order: list[Column],
                 ts: str = "effective_ts",
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Build the version table of ``key`` from observations.

    ``order`` ranks observations that share a key and time (descending, most
    significant first, unique); only the first of them counts.
    Returns ``key, *tracked, *untracked, effective_ts, __START_AT, __END_AT``.
    """
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).cast("long")
    obs = (
        observations.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .withColumn("_chunk", chunk)
        .repartition(key, "_chunk")
    )
    same_time = Window.partitionBy(key, "_chunk", ts).orderBy(*order)
    obs = obs.withColumn("_rn", F.row_number().over(same_time)).where("_rn = 1").drop("_rn")

    in_chunk = Window.partitionBy(key, "_chunk").orderBy(ts)
    obs = (
        obs.withColumn("_attrs", F.struct(*tracked))
        .withColumn("_prev", F.lag("_attrs").over(in_chunk))
        .withColumn("_first", F.col("_prev").isNull())
        .withColumn("_inner_change", ~F.col("_first") & ~F.col("_attrs").eqNullSafe(F.col("_prev")))
    )

    inner_change_ts = F.when(F.col("_inner_change"), F.col(ts))
    chunks = obs.groupBy(key, "_chunk").agg(
        F.min(ts).alias("_first_ts"),
        F.min_by("_attrs", F.col(ts)).alias("_first_attrs"),
        F.max_by("_attrs", F.col(ts)).alias("_last_attrs"),
        F.max(inner_change_ts).alias("_inner_last_change"),
        F.min(inner_change_ts).alias("_inner_first_change"),
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last_attrs").over(by_chunk)).withColumn(
        "_first_change",
        F.col("_prev_last").isNull() | ~F.col("_first_attrs").eqNullSafe(F.col("_prev_last")),
    )
    first_change_ts = F.when(F.col("_first_change"), F.col("_first_ts"))
    chunks = chunks.withColumns(
        {
            "_chunk_last_change": F.coalesce("_inner_last_change", first_change_ts),
            "_chunk_first_change": F.coalesce(first_change_ts, F.col("_inner_first_change")),
        }
    ).withColumns(
        {
            "_inherited": F.max("_chunk_last_change").over(
                by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
            "_next_chunk_change": F.min("_chunk_first_change").over(
                by_chunk.rowsBetween(1, Window.unboundedFollowing)),
        }
    )

    obs = obs.join(
        chunks.select(key, "_chunk", "_first_change", "_inherited", "_next_chunk_change"),
        [key, "_chunk"],
    )
    change = F.when(F.col("_first"), F.col("_first_change")).otherwise(F.col("_inner_change"))
    change_ts = F.when(F.col("_change"), F.col(ts))
    obs = obs.withColumn("_change", change).withColumns(
        {
            "_version": F.coalesce(
                F.max(change_ts).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)),
                F.col("_inherited"),
            ),
            "_next": F.coalesce(
                F.min(change_ts).over(in_chunk.rowsBetween(1, Window.unboundedFollowing)),
                F.col("_next_chunk_change"),
            ),
        }
    )
    values = tracked + untracked
    versions = obs.groupBy(key, "_version").agg(
        F.max_by(F.struct(*values, F.col(ts).alias("_ts")), F.col(ts)).alias("_last"),
        F.min("_next").alias("__END_AT"),
    )
    return versions.select(
        key,
        *[F.col("_last")[c].alias(c) for c in values],
        F.col("_last")["_ts"].alias("effective_ts"),
        F.col("_version").alias("__START_AT"),
        "__END_AT",
    )


def open_versions(dim: DataFrame) -> DataFrame:
    """The current version of every key."""
    return dim.where(F.col("__END_AT").isNull())


def version_at(dim: DataFrame, at: Column) -> Column:
    """Condition selecting the version valid at instant ``at``."""
    return (dim["__START_AT"] <= at) & (dim["__END_AT"].isNull() | (at < dim["__END_AT"]))
