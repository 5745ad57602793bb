"""What a new load changes in the warehouse tables, and bringing older tables up to date with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans.warehouse import Warehouse
from cardlake.sources import sinks


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that differ, each with ``copies``: how many to add, or below 0, to remove.

    Rows are compared as a whole; nulls are equal, and a repeated row counts as
    often as it occurs.  A changed row gives one row to remove and one to add.
    """
    counted = new.withColumn("copies", F.lit(1)).unionByName(old.withColumn("copies", F.lit(-1)))
    return counted.groupBy(*new.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "card_id") -> DataFrame:
    """``old`` with the rows of :func:`table_changes` added and removed.

    Only rows of changed keys are counted; all others pass through.  ``key`` may not be null.
    """
    touched = changes.select(key).distinct()
    edited = (old.join(touched, key, "left_semi").withColumn("copies", F.lit(1)).unionByName(changes)
              .groupBy(*old.columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
              .select(*old.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")).drop("_copy"))
    return old.join(touched, key, "left_anti").unionByName(edited)


def update_warehouse(spark: SparkSession, old: Warehouse, new: Warehouse, folder: str) -> DataFrame:
    """Write what ``new`` changes to ``folder/changes`` and the updated old tables to ``folder/tables``.

    Returns ``table_name, card_id, added, removed`` for every card with a
    difference, so that followers of a table can reload these cards only.
    """
    reports = []
    for name, table in new.tables().items():
        before = old.tables()[name]
        sinks.write_parquet(table_changes(before, table), f"{folder}/changes/{name}")
        changes = spark.read.parquet(f"{folder}/changes/{name}")
        sinks.write_parquet(apply_changes(before, changes), f"{folder}/tables/{name}")
        reports.append(changes.groupBy(F.lit(name).alias("table_name"), "card_id").agg(
            F.sum(F.greatest("copies", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed")))
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report
