"""Retention of the feed-derived price table: keep the newest days only.

The table is partitioned by ``date``; expiring rows is dropping whole date
partitions, which touches no surviving file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources import sinks

RETENTION_DAYS = 90
FILES_PER_DATE = 4


def write_and_expire(spark: SparkSession, prices: DataFrame, path: str, days: int = RETENTION_DAYS) -> list[str]:
    """Write ``prices`` partitioned by date to ``path``, a new folder, then drop expired dates.

    Returns the partition folders removed.  Only folders this call wrote are
    ever removed.
    """
    # By date first, or every task would write a file for every date; a second key keeps large days spread.
    parted = prices.repartition("date", F.pmod(F.xxhash64("card_id"), F.lit(FILES_PER_DATE)))
    sinks.write_parquet(parted, path, mode="error", partition_by=["date"])
    table = spark.read.parquet(path)
    latest = table.agg(F.max("date")).first()[0]
    if latest is None:
        return []
    cutoff = latest - _dt.timedelta(days=days - 1)
    expired = [r[0] for r in table.where(F.col("date") < F.lit(cutoff)).select("date").distinct().collect()]
    folders = [f"{path}/date={day.isoformat()}" for day in expired]
    return [folder for folder in folders if sinks.delete_folder(spark, folder)]
