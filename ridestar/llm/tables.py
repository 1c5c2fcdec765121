"""Reading delivered tables and saving intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestar.session import checkpoint_root, fresh_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A delivered table, by any path that Spark can read."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later reads survive the loss of any executor, and a join on a saved side
    shuffles that side itself, so Spark can split a hot key.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once as a compressed table in the shared folder; readers take only the columns they need."""
    path = fresh_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
