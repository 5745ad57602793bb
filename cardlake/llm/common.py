"""Helpers that several operators share: staging and distributed running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import work_dir

# A word is a run of characters other than ASCII white space (Java and Python syntax).
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and return the written table.

    Later steps read the files, so the plan above runs once and a lost
    executor costs no recomputation beyond its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_key(column: Column, buckets: int) -> Column:
    """A bucket from 0 to ``buckets - 1`` by hash, the same on every run."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def running_start(df: DataFrame, group: str, runs: list[str], order: list[str], size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all earlier rows of the same group.

    Rows of a group are ordered by ``runs``, then by ``order``.  The columns in
    ``runs`` cut each group into many short runs: only the totals of the runs
    are added up in order, and each run is summed on its own, so that a group
    holding most of the table is still spread over many tasks.  No column may
    be null.
    """
    before = Window.partitionBy(group).orderBy(*runs).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, *runs).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, *runs).agg(F.sum(size).alias("_total"))
    bases = totals.select(group, *runs, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    return (df.join(bases, [group, *runs])
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(size).over(within), F.lit(0)))
            .drop("_base"))
